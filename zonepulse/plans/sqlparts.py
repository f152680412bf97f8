"""Shared fragments of the DuckDB reference SQL that states what jobs return.

The tables are views under their own names; timestamps there are UTC
instants. Every fragment is plain SQL text.
"""

# Start of the epoch-aligned interval of a given length holding a timestamp.
def floor_ts(col: str, micros: int) -> str:
    return f"make_timestamp(epoch_us({col}) - epoch_us({col}) % {micros})"


# A UTC instant as a plain timestamp.
def utc(col: str) -> str:
    return f"({col} AT TIME ZONE 'UTC')"


# The request-line split rule as a list of tokens.
def tokens(col: str) -> str:
    return (f"(CASE WHEN {col} IS NULL THEN []::VARCHAR[] "
            f"WHEN {col} = '' THEN [''] "
            f"WHEN rtrim({col}, ',') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({col}, ','), ',') END)")


# A location in NFC and lower case, without white space around it.
def canonical(col: str) -> str:
    spaces = [*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
    return f"lower(trim(nfc_normalize({col}), {' || '.join(f'chr({c})' for c in spaces)}))"


# Well-formed UTF-8 sequences, written over upper-case hex digit pairs.
UTF8_SEQUENCE_HEX = (
    r"(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    r"|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]"
    r"|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F](?:[89AB][0-9A-F]){2}"
    r"|F[1-3](?:[89AB][0-9A-F]){3}|F48[0-9A-F](?:[89AB][0-9A-F]){2})"
)
# Maximal subparts of ill-formed sequences: a cut-off valid prefix, else one byte.
UTF8_BAD_UNIT_HEX = (
    r"(?:E0[AB][0-9A-F]|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F]|ED[89][0-9A-F]"
    r"|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?"
    r"|F48[0-9A-F](?:[89AB][0-9A-F])?|[0-9A-F]{2})"
)


# Bytes decoded as UTF-8, each maximal ill-formed subpart replaced by U+FFFD.
def decoded(col: str) -> str:
    unit = f"(?:{UTF8_SEQUENCE_HEX}+|{UTF8_BAD_UNIT_HEX})"
    return (f"array_to_string(list_transform(regexp_extract_all(hex({col}), '{unit}'), "
            f"lambda x: CASE WHEN regexp_full_match(x, '{UTF8_SEQUENCE_HEX}+') "
            f"THEN decode(unhex(x)) ELSE chr(65533) END), '')")


# True for non-null bytes that are not well-formed UTF-8.
def malformed(col: str) -> str:
    return (f"({col} IS NOT NULL AND octet_length({col}) > 0 AND NOT "
            f"regexp_full_match(hex({col}), '{UTF8_SEQUENCE_HEX}+'))")


# A console line without one trailing carriage return.
def clean(col: str) -> str:
    return (f"(CASE WHEN suffix({col}, chr(13)) THEN left({col}, length({col}) - 1) "
            f"ELSE {col} END)")


REPORT_RE = r"(?s)^Location: (.*) - Demand Count: ([0-9]+)$"
HEADER_RE = r"^Time: ([0-9]+) ms$"


# Pieces of a string cut at every occurrence of sep, trailing empty pieces dropped.
def java_split(col: str, sep: str) -> str:
    parts = f"string_split({col}, '{sep}')"
    last = f"list_position(list_reverse(list_transform({parts}, lambda x: x <> '')), true)"
    return (f"(CASE WHEN coalesce({last}, 0) = 0 THEN []::VARCHAR[] "
            f"ELSE list_slice({parts}, 1, len({parts}) - {last} + 1) END)")
