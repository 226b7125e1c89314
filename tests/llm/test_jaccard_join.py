import random
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction
from itertools import combinations

import pytest

from lakestar import sizing
from lakestar.llm.jaccard_join import JaccardJoin
from lakestar.operators import joins
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import multiset, values

pytestmark = pytest.mark.slow

JOINS = {
    "by cost": JaccardJoin(3, 0.9),
    "small blocks": JaccardJoin(5, 0.8, block=4, frequency_bits=3),
    "scans only": JaccardJoin(3, 0.9, boundary=0, crowded=1000, block=16),
    "triples": JaccardJoin(5, 0.8, boundary=20, crowded=1000, subset_size=3),
}


def brute_force_jaccard_join(rows, width, threshold):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[n : n + width]) for n in range(max(len(words) - width, 0) + 1)
        } - {()}

    shingle_sets = [extract_shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and overlap >= Fraction(str(threshold)) * (
            len(left) + len(right) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), doc_label, shingle_set in zip(
        rows, labels, shingle_sets, strict=True
    ):
        member_ids = [
            row[0]
            for row, label in zip(rows, labels, strict=True)
            if label == doc_label and row[0] is not None
        ]
        yield doc_id, len(shingle_set), min(member_ids, default=None)


def make_near_duplicate_clusters():
    """Return near-duplicates around the threshold, chains, a large cluster without its original, and boilerplate."""
    rng = random.Random(0)
    texts = ["a b", "A  B", "a b c", "a a a a a a a", "a a a a a"]
    for seed in range(20, 50):
        length = rng.choice([12, 25, 60, 130, 400])
        original = generate_text(seed, length)
        for copy_index in range(rng.randint(1, 5)):
            edit_positions = rng.sample(range(length), rng.randint(0, 1 + length // 50))
            words = replace_words(
                original, *edit_positions, word=f"copy{copy_index}"
            ).split()
            texts.append(" ".join(words[: length - rng.randint(0, length // 8)]))
    chain_words = [f"w{n}" for n in range(200)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 60, 4)]
    texts += [" ".join(f"v{n}" for n in range(length)) for length in (12, 11, 9, 8)]
    texts += [
        replace_words(
            generate_text(7, 150), *rng.sample(range(150), 1 + n % 4), word=f"c{n}"
        )
        for n in range(70)
    ]
    texts += [
        f"{generate_text(8, 60)} {generate_text(n, n % 17)}" for n in range(100, 140)
    ]
    rng.shuffle(texts)
    return [*make_edge_case_rows(), *enumerate(texts, 100)]


@pytest.fixture(scope="module")
def components(spark):
    """Compute the results of all ``JOINS`` concurrently, since each runs many small jobs that leave cores idle."""
    docs = with_conflicting_columns(
        create_documents_df(spark, make_near_duplicate_clusters()),
        "size",
        "node",
        "identity",
    )
    with ThreadPoolExecutor() as pool:
        return dict(
            zip(
                JOINS,
                pool.map(lambda join: values(join.components(docs)), JOINS.values()),
                strict=True,
            )
        )


@pytest.mark.parametrize("name", JOINS)
def test_components_match_brute_force(components, name):
    assert components[name] == multiset(
        *brute_force_jaccard_join(
            make_near_duplicate_clusters(),
            JOINS[name].shingle_words,
            JOINS[name].threshold,
        )
    )


def test_components_match_brute_force_with_salting_and_no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    assert values(
        JaccardJoin().components(
            create_documents_df(spark, make_near_duplicate_clusters())
        )
    ) == multiset(*brute_force_jaccard_join(make_near_duplicate_clusters(), 5, 0.8))


def test_keep_first_retains_one_row_per_component(spark):
    rows = [
        *make_edge_case_rows(),
        (0, replace_words(generate_text(2), 40)),
        (9, replace_words(generate_text(3), 7)),
    ]
    deduplicated = JaccardJoin().keep_first(
        with_conflicting_columns(create_documents_df(spark, rows), "stays", "identity")
    )
    assert sorted(str(row.doc_id) for row in deduplicated.collect()) == sorted(
        map(str, [0, 1, 9, None, 2, 3, 4, 5, 7, -8, 2**63 - 1])
    )
    assert_conflicting_columns_preserved(deduplicated, "stays", "identity")


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    comparison_counts = []
    original_verify = JaccardJoin._verify
    monkeypatch.setattr(
        JaccardJoin,
        "_verify",
        lambda *args: comparison_counts.append(args[1].count())
        or original_verify(*args),
    )
    rows = [
        (n, replace_words(generate_text(1, 200), n % 200, word=f"copy{n}"))
        for n in range(1500)
    ]
    assert values(
        JaccardJoin(3, 0.9).components(create_documents_df(spark, rows)), "component_id"
    ) == {(0,): 1500}
    assert sum(comparison_counts) < 8 * 1500


def test_rejects_threshold_too_low_for_subset_size():
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(threshold=0.5)
