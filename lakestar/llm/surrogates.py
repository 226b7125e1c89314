"""Pseudonymisation of personal data (PII) with keyed, format-preserving surrogates, using only DataFrame functions.

Email and IP addresses, card, phone and national id numbers, secrets and the words of personal names are replaced with
values of the same kind, script and format; names also keep their gender. The mapping from entities to surrogates is
one-to-one across the whole corpus, and no surrogate equals a real value detected in the corpus.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions.reuse import built_once
from lakestar.llm.columns import row_join_key, unpack_row, pack_row
from lakestar.llm.entities import (
    generate_surrogate_value,
    resolve_entity,
    interleave,
    build_mention_pattern,
    extract_name_words,
    format_like_mention,
)
from lakestar.operators.joins import lookup_join, union_all
from lakestar.sizing import broadcast_if_small
from lakestar.sources.scratch import materialize, materialize_with_metrics

MAX_ATTEMPTS = 64


def replace_personal_data(
    docs: DataFrame, key: str, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pseudonymise ``text`` and add ``replacements``, the ``kind`` and ``surrogate`` of each mention in text order.

    The result is deterministic for a given corpus and ``key``. Anyone with the key or the job's query plans, which
    contain its digest, can test guesses against the output, so keep both secret. Intermediate tables in the checkpoint
    directory contain the original values until the application ends.

    Texts without personal data, including empty and null texts, are returned unchanged with no replacements. Ids may
    be duplicated or null, and duplicate rows are rewritten identically. Empty input returns an empty result, and an
    existing ``replacements`` column is overwritten.
    """
    if not key:
        raise ValueError("the key must not be empty")
    keyed_docs = docs.select(pack_row(), row_join_key(id_column, text))
    original_text = F.col("row")[text]
    pattern = build_mention_pattern(F.col("names"))

    docs_with_names = keyed_docs.select(
        "identity", "row", extract_name_words(original_text).alias("names")
    )
    matches = F.posexplode(F.regexp_extract_all(original_text, pattern, 0)).alias(
        "at", "mention"
    )
    raw_mentions = materialize(docs_with_names.select("identity", matches))
    mentions = raw_mentions.withColumn("entity", _mention_entity())

    mapped_mentions = lookup_join(
        mentions,
        assign_surrogates(mentions.select("entity").distinct(), key),
        "entity",
        "identity",
    )
    kind = F.col("entity.kind")
    mention = F.col("mention")
    replacement = F.struct(
        kind.alias("kind"),
        format_like_mention(mention, kind, F.col("surrogate")).alias("surrogate"),
    )
    doc_replacements = mapped_mentions.groupBy("identity").agg(
        F.sort_array(F.collect_set(F.struct("at", replacement.alias("written"))))[
            "written"
        ].alias("replacements"),
        F.collect_set(F.when(kind.endswith("_name"), mention)).alias("names"),
    )

    rewritten_text = interleave(
        F.split(original_text, pattern), F.col("replacements.surrogate")
    )
    new_text = F.when(F.col("replacements").isNull(), original_text).otherwise(
        rewritten_text
    )
    output_columns = {
        "row": F.col("row").withField(text, new_text),
        "replacements": F.coalesce("replacements", F.array()),
    }
    joined = keyed_docs.join(
        broadcast_if_small(materialize(doc_replacements)), "identity", "left"
    )
    return unpack_row(joined.withColumns(output_columns), "replacements")


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``entity``.

    Each attempt generates a candidate for every unassigned entity from a hash of the key, entity and attempt number.
    Candidates that collide with a real value or an assigned surrogate are rejected, and a candidate shared by several
    entities goes to the smallest one. Raises ``ValueError`` if the corpus contains so many values of one format that
    no unused surrogate is found within ``MAX_ATTEMPTS``.
    """
    entities = materialize(entities)
    key_digest = F.lit(hashlib.sha256(key.encode()).hexdigest())
    seed = F.sha2(
        F.concat_ws(
            ":", key_digest, "attempt", "entity.kind", "entity.value", key_digest
        ),
        256,
    )
    real_values = entities.select("entity", F.col("entity.value").alias("surrogate"))
    pending, assignments = entities, []
    for attempt in range(MAX_ATTEMPTS):
        seeded = pending.withColumn("attempt", F.lit(attempt)).withColumn("seed", seed)
        candidates = seeded.groupBy(_candidate_surrogate().alias("surrogate")).agg(
            F.min("entity").alias("entity")
        )
        assignments.append(
            materialize(
                candidates.join(
                    union_all([real_values, *assignments]).select("surrogate"),
                    "surrogate",
                    "left_anti",
                )
            )
        )
        pending, n_pending = materialize_with_metrics(
            pending.join(assignments[-1], "entity", "left_anti"), F.count("*")
        )
        if not n_pending:
            return union_all(assignments)
    raise ValueError(
        f"{n_pending} entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )


@built_once
def _mention_entity() -> Column:
    return resolve_entity(F.col("mention"))


@built_once
def _candidate_surrogate() -> Column:
    return generate_surrogate_value(
        F.col("entity.kind"), F.col("entity.value"), F.col("seed"), F.col("attempt")
    )
