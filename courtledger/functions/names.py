"""Name normalization for matching spelling variants."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lower, regexp_replace, trim


def plain_form(name: Column | str) -> Column:
    """Normalize a name by stripping accents, lowercasing, and collapsing and trimming whitespace."""

    # Spark has no Unicode normalization, so this step uses an Arrow UDF. The rest runs in the JVM.
    @arrow_udf("string")
    def normalize_nfd(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFD")

    unaccented = regexp_replace(normalize_nfd(name), r"\p{Mn}+", "")
    return trim(regexp_replace(lower(unaccented), r"(?U)\s+", " "))
