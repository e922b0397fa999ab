"""Column expressions: key conversions, guarded arithmetic, file names and diagnosis rules.

Every function here returns a native ``Column`` so that it runs inside whole-stage code generation.
"""

from roadhealth.functions.arithmetic import add_measures, percent_ratio, safe_ratio
from roadhealth.functions.diagnosis import land_transport
from roadhealth.functions.files import (
    ADMISSION_FILE_PATTERN,
    admission_file_name,
    file_month,
    file_name_of_path,
    file_state,
    file_year,
)
from roadhealth.functions.keys import (
    drop_check_digit,
    float_code_to_key,
    float_year_to_text,
    to_text,
    whole_number,
)

__all__ = [
    "ADMISSION_FILE_PATTERN",
    "add_measures",
    "admission_file_name",
    "drop_check_digit",
    "file_month",
    "file_name_of_path",
    "file_state",
    "file_year",
    "float_code_to_key",
    "float_year_to_text",
    "land_transport",
    "percent_ratio",
    "safe_ratio",
    "to_text",
    "whole_number",
]
