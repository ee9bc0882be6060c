"""Extract hashtags, tags, words and channel links from video text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
)

CHANNEL_URL = "https://video.example/channel/"


def hashtags(*texts: Column | str) -> Column:
    """Extract distinct hashtags, lowercased and without the leading ``#``."""
    matches = regexp_extract_all(concat_ws(" ", *texts), lit(r"#([\p{L}\p{Nd}_]+)"), 1)
    return array_distinct(transform(matches, lambda tag: lower(tag)))


def normalise_tags(tags: Column) -> Column:
    """Trim, lowercase and deduplicate an array of tags, dropping empty strings."""
    cleaned = transform(tags, lambda tag: lower(trim(tag)))
    return coalesce(array_remove(array_distinct(cleaned), ""), array())


def words(*texts: Column | str) -> Column:
    """Tokenise text in any Unicode script into lowercase words, excluding URLs."""
    text_without_urls = regexp_replace(concat_ws(" ", *texts), r"https?://\S+", " ")
    return regexp_extract_all(
        lower(text_without_urls), lit(r"\p{L}[\p{L}\p{M}\p{Nd}]*"), 0
    )


def linked_channels(text: Column, channel_url: str = CHANNEL_URL) -> Column:
    """Extract the distinct channel IDs that follow ``channel_url`` in the text."""
    pattern = rf"\Q{channel_url}\E(?=([A-Za-z0-9_-]+))"
    return array_distinct(regexp_extract_all(text, lit(pattern), 1))
