"""A CSV dialect that round-trips typed tables losslessly."""

from uuid import uuid4

from hireloom.sources.store import FileFormat

# Multiline CSV files are not splittable, so limit each file to what a single task can read.
RECORDS_PER_FILE = 500_000

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Nulls are written as unquoted empty fields and empty strings as quoted ones. The reader only distinguishes them
# when nullValue is non-empty, so use a random sentinel that matches no field.
LOSSLESS_CSV = FileFormat(
    "csv",
    write_options={
        **_DIALECT,
        "nullValue": "",
        "emptyValue": '""',
        "maxRecordsPerFile": str(RECORDS_PER_FILE),
    },
    read_options={
        **_DIALECT,
        "nullValue": uuid4().hex,
        "multiLine": "true",
        "mode": "FAILFAST",
    },
)
