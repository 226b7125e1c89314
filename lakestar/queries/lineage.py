"""Model and author lineage, derived from the catalogue's ``base_model:`` tags."""

from pyspark.sql import DataFrame, SparkSession

from lakestar.plans import lineage
from lakestar.sources.inputs import Inputs


def lineage_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every model back through its first base model to its root foundation model.

    Chains may have any length. A model whose chain reaches a cycle has no root and is flagged.
    """
    return lineage.find_foundation_models(Inputs(spark, data_dir)["catalog_models"])


def lineage_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each base model's direct and transitive descendants, and sum their downloads.

    Each descendant is counted once, even if it is reachable by multiple paths.
    """
    return lineage.compute_descendant_totals(Inputs(spark, data_dir)["catalog_models"])


def model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group models into families (components connected by fine-tuning or merging), to report adoption by family.

    Returns one row per model, with its family's smallest id, size and downloads.
    """
    return lineage.find_model_families(Inputs(spark, data_dir)["catalog_models"])


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score authors by how much other authors, especially influential ones, build on their models.

    The score is a weighted PageRank after 20 iterations; the scores of all authors sum to 1.
    """
    return lineage.compute_author_pagerank(Inputs(spark, data_dir)["catalog_models"])


def license_inheritance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the licences of derived models with those of their base models, to detect relicensing.

    Returns one row per combination of base and derived licences, with the derived models and their downloads.
    ``is_relicensed`` is null where either side declares no licence.
    """
    return lineage.compute_license_flows(Inputs(spark, data_dir)["catalog_models"])
