"""Column expressions for validating user ids and normalising tags in the Q&A site dumps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel value used in the dumps for a deleted account or a missing date.
PLACEHOLDER = "NA"


def has_value(text: Column) -> Column:
    """Check that a field is not null, empty or the placeholder. Never returns null."""
    return text.isNotNull() & ~text.isin("", PLACEHOLDER)


def valid_user_id(owner_id: Column) -> Column:
    """Return `owner_id` unchanged, or null if it is null, empty or the placeholder."""
    return F.when(has_value(owner_id), owner_id)


def normalize_tag(tag: Column | str) -> Column:
    """Trim spaces from a tag and convert it to lowercase."""
    return F.lower(F.trim(tag))


def landed_before(cutoff: str) -> Column:
    """Check whether `landed_at` is before `cutoff`, a UTC date or timestamp."""
    return F.col("landed_at") < F.to_timestamp_ntz(F.lit(cutoff))


def question_words() -> Column:
    """Extract the distinct lowercase words from a question's full `title` and `body`, ignoring HTML markup."""
    plain_text = F.regexp_replace(
        F.lower(F.concat_ws(" ", "title", "body")), r"</?[a-z][^<>]*+>|&#?\w++;", " "
    )
    return F.array_distinct(
        F.regexp_extract_all(plain_text, F.lit(r"[\p{L}\p{N}]+"), 0)
    )
