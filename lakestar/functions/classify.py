"""Business rules for classifying models and authors. All matching is exact and case-sensitive."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakestar.functions.reuse import built_once

# Task tags by domain.
DOMAIN_TASKS = {
    "NLP": (
        "text-generation",
        "text-classification",
        "token-classification",
        "question-answering",
        "summarization",
        "translation",
        "fill-mask",
        "zero-shot-classification",
        "sentence-similarity",
    ),
    "Computer Vision": (
        "image-classification",
        "object-detection",
        "image-segmentation",
        "image-to-text",
        "text-to-image",
        "depth-estimation",
    ),
    "Audio": ("automatic-speech-recognition", "audio-classification", "text-to-speech"),
    "RL & Robotics": ("reinforcement-learning", "robotics"),
    "Tabular": ("tabular-classification", "tabular-regression"),
    "Embeddings": ("feature-extraction",),
}
OTHER_DOMAIN = "Other"

# Minimum downloads for each model popularity tier.
POPULARITY_THRESHOLDS = {"Mega": 1_000_000, "Popular": 100_000, "Growing": 10_000}
LOWEST_POPULARITY = "Emerging"

# Minimum total downloads for each author tier.
AUTHOR_TIER_THRESHOLDS = {
    "Tier 1 - Major": 100_000_000,
    "Tier 2 - Notable": 10_000_000,
    "Tier 3 - Growing": 1_000_000,
}
LOWEST_AUTHOR_TIER = "Tier 4 - Emerging"

# Accounts treated as major labs when no lookup table is provided.
DEFAULT_MAJOR_LABS = (
    "meta-llama",
    "google",
    "microsoft",
    "facebook",
    "bigscience",
    "EleutherAI",
    "stabilityai",
    "mistralai",
    "openai",
    "deepseek-ai",
)
# Substrings that mark an account name as academic.
ACADEMIC_KEYWORDS = ("university", "academic")
COMMUNITY = "Community"


def first_match(rules: Iterable[tuple[Column, str]], default: str) -> Column:
    """Return the label of the first rule whose condition is true, or ``default`` if none matches."""
    (condition, label), *remaining_rules = rules
    case_expr = F.when(condition, label)
    for condition, label in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def assign_group(
    value: Column, groups: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first group containing ``value``, or ``default`` if there is none."""
    return first_match(
        ((value.isin(*members), group) for group, members in groups.items()), default
    )


def assign_tier(value: Column, thresholds: Mapping[str, int], default: str) -> Column:
    """Return the tier with the highest threshold that ``value`` meets, or ``default`` if there is none."""
    tiers_desc = sorted(thresholds, key=thresholds.get, reverse=True)
    return first_match(
        ((value >= thresholds[tier], tier) for tier in tiers_desc), default
    )


@built_once
def domain_group(task: str = "pipeline_tag") -> Column:
    """Map a task tag to its domain. Unlisted and null tags map to ``Other``."""
    return assign_group(F.col(task), DOMAIN_TASKS, OTHER_DOMAIN)


@built_once
def popularity_tier(downloads: str = "downloads_count") -> Column:
    """Return the popularity tier of a model or dataset based on its download count."""
    return assign_tier(F.col(downloads), POPULARITY_THRESHOLDS, LOWEST_POPULARITY)


@built_once
def author_tier(downloads: str = "total_downloads") -> Column:
    """Return an author's tier based on total downloads across their models."""
    return assign_tier(F.col(downloads), AUTHOR_TIER_THRESHOLDS, LOWEST_AUTHOR_TIER)


def author_type(author: Column, is_major_lab: Column) -> Column:
    """Classify an author as ``Major Lab``, else ``Academic`` by keyword, else ``Community`` (including nulls)."""
    academic_rules = [
        (author.contains(keyword), "Academic") for keyword in ACADEMIC_KEYWORDS
    ]
    return first_match([(is_major_lab, "Major Lab"), *academic_rules], COMMUNITY)
