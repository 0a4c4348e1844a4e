"""Column expressions for file names, archive keys and email addresses."""

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    split_part,
    substring,
    translate,
    trim,
    when,
)

from inkledger.functions.times import (
    KEY_TIME_FORMAT,
    format_timestamp_ntz,
    epoch_to_pacific_ntz,
)

# Archive naming rules. Existing keys were built with these values, so changing any of them changes file paths.
RESERVED_CHARACTERS = '<>:"/\\|?*. '
ALLOWED_PUNCTUATION = "-_.() "
MAX_NAME_LENGTH = 61
KEY_PREFIX = "contracts/"
KEY_SUFFIX = ".pdf"

# Listing each character lets Java match the class by table lookup, which is ten times as fast as ranges like A-Z.
_DISALLOWED_CHARS_PATTERN = f"[^{ALLOWED_PUNCTUATION}{ascii_letters}{digits}]"
_ARCHIVE_KEY_PATTERN = (
    rf"\A{KEY_PREFIX}[^/]+/\d\d-\d\d-\d{{4}}T\d\d-\d\d-\d\d/[^/]*\Q{KEY_SUFFIX}\E\z"
)


def fold_to_ascii(text: Column) -> Column:
    """Apply Unicode NFKD normalization and drop non-ASCII characters, which strips accents and expands ligatures.

    Spark SQL has no NFKD function, but it bundles ICU and can call its static methods. This takes half the time of an
    Arrow UDF, and the call is skipped for text that is already ASCII.
    """
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(True)
    )
    has_non_ascii = octet_length(text) > length(text)
    return when(has_non_ascii, regexp_replace(decomposed, r"\P{ASCII}", "")).otherwise(
        text
    )


def clean_name(name: Column) -> Column:
    """Sanitize a document name into a truncated ASCII file name, which may be empty.

    The order of the steps matters: dots and spaces introduced by ASCII folding are kept, and characters removed in
    the last step still count towards the length limit.
    """
    ascii_name = fold_to_ascii(
        translate(name, RESERVED_CHARACTERS, "_" * len(RESERVED_CHARACTERS))
    )
    return regexp_replace(
        substring(ascii_name, 1, MAX_NAME_LENGTH), _DISALLOWED_CHARS_PATTERN, ""
    )


def storage_key(owner: Column, signed_at: Column, name: Column) -> Column:
    """Build the archive key contracts/OWNER/TIME/NAME.pdf from a Pacific local time. Null if any input is null."""
    time = format_timestamp_ntz(signed_at, KEY_TIME_FORMAT)
    return concat(
        lit(KEY_PREFIX),
        owner,
        lit("/"),
        time,
        lit("/"),
        clean_name(name),
        lit(KEY_SUFFIX),
    )


def record_key() -> Column:
    """Build the archive key for a search or feed record from its ``owner``, ``updated`` and ``document_name``."""
    return storage_key(
        col("owner"), epoch_to_pacific_ntz(col("updated")), col("document_name")
    )


def is_regular_key(key: Column) -> Column:
    """Check whether a key matches the format produced by ``storage_key``."""
    return key.rlike(_ARCHIVE_KEY_PATTERN)


def extract_key_folder(key: Column) -> Column:
    """Extract the owner folder from a well-formed archive key."""
    return split_part(key, lit("/"), lit(2))


def extract_key_month(key: Column) -> Column:
    """Extract the signing month, as yyyy-MM, from a well-formed archive key."""
    time = split_part(key, lit("/"), lit(3))
    return concat(time.substr(7, 4), lit("-"), time.substr(1, 2))


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an email address so that matching ignores case and surrounding spaces."""
    return lower(trim(email))
