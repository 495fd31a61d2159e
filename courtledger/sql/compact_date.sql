(CASE WHEN regexp_full_match(@cell, '[0-9]{8}') AND @cell BETWEEN '16770922' AND '22620411'
      THEN try_strptime(@cell, '%Y%m%d')::DATE END)
