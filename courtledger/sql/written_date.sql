(CASE WHEN regexp_full_match(@cell, ' *[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9:.]+ ?(Z|UTC|[+-][0-9:]+)?)? *')
      THEN {{compact_date replace(trim(@cell)[:10], '-', '')}}
      ELSE {{compact_date trim(@cell, ' ')}} END)
