import random
from itertools import combinations

import pytest

from tenorline.llm.components import connected_components
from tenorline.llm.lsh_forest import Forest
from tenorline.llm.near_duplicates import near_duplicate_groups
from tenorline.llm.shingles import ShingleSets
from tenorline.llm.staging import steps
from tenorline.operators.reshape import literal_table
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    prose,
    split_words,
    to_sliced_array,
    with_edge_case_texts,
    words,
)


def reference_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            {node: low if label == high else label for node, label in labels.items()}
            if low < high
            else labels
        )
    return labels


def brute_force_near_duplicates(
    texts: dict[int, str | None], threshold_pct: int
) -> dict[int, dict]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = [word.lower() for word in split_words(text)]
        shingles[doc_id] = {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    roots = reference_connected_components(shingles, edges)
    return {
        i: {
            "n_shingles": len(shingles[i]),
            "component_id": roots[i],
            "kept": roots[i] == i,
        }
        for i in shingles
    }


def build_near_duplicate_groups() -> list[str]:
    """Build texts near the similarity threshold: a star, a chain, variants with no original, and shared boilerplate."""
    star = [
        apply_random_edits(words(1, 150), 2 + seed % 2, seed) for seed in range(90)
    ] + [words(1, 150)]
    chain = [words(2, 1000)[start : start + 200] for start in range(0, 400, 12)]
    variants = [
        apply_random_edits(words(3, 140), 1 + seed % 2, seed) for seed in range(70)
    ]
    boilerplate = [words(4, 100) + words(100 + seed, 4 + seed) for seed in range(60)]
    boundary_cases = [words(5, 104), words(5, 89), words(6, 104), words(6, 88)]
    texts = [
        " ".join(tokens)
        for tokens in star + chain + variants + boilerplate + boundary_cases
    ]
    texts += [prose(7, 40)] * 30 + [
        prose(7, 40).replace("ba", "BA").replace(" ", "\n ")
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "percent, forest",
    [(85, None), (80, None), (85, Forest(24, max_depth=5, region_size=2))],
)
def test_near_duplicate_groups_match_brute_force(spark, percent, forest):
    texts = with_edge_case_texts(build_near_duplicate_groups())
    groups_df = near_duplicate_groups(documents(spark, texts), percent, forest=forest)
    assert collect_by_doc_id(groups_df) == brute_force_near_duplicates(texts, percent)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, {})).collect() == []


def test_lsh_forest_limits_candidate_pairs_and_excludes_unrelated_documents(spark):
    group_size = 1500
    forest = Forest.for_similarity(0.85)
    texts = [
        " ".join(apply_random_edits(words(1, 200), 1, seed))
        for seed in range(group_size)
    ] + [prose(n, 99) for n in range(2, 99)]
    signatures = forest.signatures(
        ShingleSets.of(to_sliced_array(texts), 5)
    ).to_pylist()
    signatures_df = literal_table(
        spark, enumerate(signatures), "doc_id long, signature binary"
    )
    pairs = forest.neighbours(signatures_df).filter("low < high").toArrow()
    assert len(pairs) < 30 * group_size
    assert {*pairs["low"].to_pylist(), *pairs["high"].to_pylist()} == set(
        range(group_size)
    )


def test_connected_components_merge_across_partitions(spark):
    nodes = random.Random(1).sample(range(-200, 200), 400)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[200], node) for node in nodes[201:390]),
        (nodes[395],) * 2,
    ]
    with steps(spark) as step:
        roots = dict(
            connected_components(
                literal_table(spark, edges, "a long, b long"), step, 120
            ).collect()
        )
    assert roots == {
        node: root
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    }
