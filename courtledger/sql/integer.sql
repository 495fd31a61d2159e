(CASE WHEN regexp_full_match(@cell, ' *[+-]?[0-9]+ *') THEN try_cast(@cell AS INTEGER) END)
