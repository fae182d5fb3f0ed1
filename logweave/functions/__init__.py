"""Native column expressions (no Python UDFs) used by every job in the package."""
from logweave.functions.sketches import approx_distinct
from logweave.functions.files import (
    batch_file_valid,
    batch_of_file,
    date_parts,
    hire_year,
)
from logweave.functions.numbers import (
    decimal_double,
    double_or_default,
    exact_sum,
    float_literal_double,
    int_or_default,
    is_valid_long,
    long_or_zero,
    strict_int,
    strict_long,
    to_double,
    to_int,
    to_long,
)
from logweave.functions.text import (
    CONTROL_AND_SPACE,
    field,
    jvm_split,
    plain_split,
    trim_ctl,
)
from logweave.functions.weblog import (
    access_ts,
    hour_of_file_name,
    ip_prefix,
    normalize_access_time,
    url_path,
    url_without_query,
)

__all__ = [
    "CONTROL_AND_SPACE", "access_ts", "approx_distinct", "batch_file_valid", "batch_of_file", "date_parts",
    "decimal_double", "double_or_default", "exact_sum", "field", "float_literal_double",
    "hire_year", "hour_of_file_name", "int_or_default", "ip_prefix", "is_valid_long",
    "jvm_split", "long_or_zero", "normalize_access_time", "plain_split", "strict_int",
    "strict_long", "to_double", "to_int", "to_long", "trim_ctl", "url_path", "url_without_query",
]
