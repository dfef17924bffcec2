"""Reader and writer options for lossless round trips through each file format."""

MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# RFC 4180: quotes are escaped by doubling, backslashes are literal, whitespace is kept and fields may span lines.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

FILE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "csv": {**_CSV_OPTIONS, **MICROSECOND_TIMESTAMP_OPTIONS},
    "json": {"mode": "FAILFAST", **MICROSECOND_TIMESTAMP_OPTIONS},
}
