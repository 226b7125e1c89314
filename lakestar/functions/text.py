"""Label normalization and tag parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Tag categories. Tags in the prefixed facets have the form ``<facet>:<value>``.
PREFIXED_FACETS = ("license", "dataset", "base_model")
TAG_FACETS = (*PREFIXED_FACETS, "language", "topic")

# ISO 639-1 language codes.
_LANGUAGE_CODES = (
    "aa ab ae af ak am an ar as av ay az ba be bg bi bm bn bo br bs ca ce ch co cr cs cu cv cy da de dv dz ee el en "
    "eo es et eu fa ff fi fj fo fr fy ga gd gl gn gu gv ha he hi ho hr ht hu hy hz ia id ie ig ii ik io is it iu ja "
    "jv ka kg ki kj kk kl km kn ko kr ks ku kv kw ky la lb lg li ln lo lt lu lv mg mh mi mk ml mn mr ms mt my na nb "
    "nd ne ng nl nn no nr nv ny oc oj om or os pa pi pl ps pt qu rm rn ro ru rw sa sc sd se sg si sk sl sm sn so sq "
    "sr ss st su sv sw ta te tg th ti tk tl tn to tr ts tt tw ty ug uk ur uz ve vi vo wa wo xh yi yo za zh zu"
).split()


def normalize_label(label: Column | str, default: str | None = UNKNOWN) -> Column:
    """Lowercase and trim a label; a null or empty label becomes ``default``."""
    return F.coalesce(F.nullif(F.trim(F.lower(label)), F.lit("")), F.lit(default))


def distinct_tags(tags: Column | str) -> Column:
    """Deduplicate a tag array and drop null and empty elements."""
    return F.array_except(tags, F.array(F.lit(""), F.lit(None)))


def tag_kind(tag: Column) -> Column:
    """Return the text before a tag's first colon, such as ``license``; ``plain`` if it has no colon."""
    return F.when(tag.contains(":"), F.substring_index(tag, ":", 1)).otherwise("plain")


def classify_tag(tag: Column) -> Column:
    """Map a tag to one of ``TAG_FACETS``, defaulting to ``topic``."""
    is_language = tag.isin("multilingual", *_LANGUAGE_CODES)
    return (
        F.when(tag_kind(tag).isin(*PREFIXED_FACETS), tag_kind(tag))
        .when(is_language, "language")
        .otherwise("topic")
    )


def extract_tag_value(tag: Column, facet: str) -> Column:
    """Extract the value from a ``<facet>:<value>`` tag; null for any other tag."""
    prefix = f"{facet}:"
    return F.when(tag.startswith(prefix), F.substr(tag, F.lit(len(prefix) + 1)))
