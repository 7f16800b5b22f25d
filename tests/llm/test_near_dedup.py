import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from airstats.llm import classes, hyperminhash
from airstats.llm.batches import lengths_to_offsets
from airstats.llm.near_dedup import Likeness, find_near_duplicates
from airstats.llm.shingles import Sets, hashed_shingles, numbered_shingles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_corpus,
    assign_doc_ids,
    generate_text,
    split_words,
)
from tests.support import assert_rows


def get_shingles(text):
    words = split_words(ascii_lower(text or ""))
    return {
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_near_dedup(texts, threshold_percent=85):
    shingles, component = {n: get_shingles(text) for n, text in texts.items()}, {
        n: n for n in texts
    }
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged_labels = {component[a], component[b]}
            component = {
                n: min(merged_labels) if label in merged_labels else label
                for n, label in component.items()
            }
    return [(n, len(shingles[n]), component[n], n == component[n]) for n in texts]


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(0, len(words), 9)] = rng.choice(["the", "of"])
    return " ".join(words)


def slice_words(text, count, start=0):
    return " ".join(text.split()[start : start + count])


BASE = generate_text("base", 150)
LONG = generate_text("long", 20_000)
CHAIN = generate_text("chain", 300)
PASSAGE = generate_text("passage", 80)
TEXTS = assign_doc_ids(
    [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("TWO\n words", "é ß İ 😀 漢字", "a " * 5, "a " * 50, "a " * 4),
        # A Jaccard similarity of 17/20 is exactly at the threshold; 16/19 is just below it.
        *(slice_words(generate_text("at", 24), count) for count in (21, 24)),
        *(slice_words(generate_text("below", 23), count) for count in (20, 23)),
        *(
            LONG,
            apply_random_edits(LONG, 0, 100),
            slice_words(LONG, 10_000) + " " + generate_text("tail", 10_000),
        ),
        *(slice_words(CHAIN, 100, start) for start in range(0, 100, 6)),
        *(apply_random_edits(BASE, n, n % 5) for n in range(150)),
        *(f"{PASSAGE} {generate_text(n, 4 + n)}" for n in range(40)),
    ]
)


def test_clusters_match_brute_force(spark, join_strategy):
    # The non-broadcast case also uses tiny blocks, so oversized buckets are split into many tiles.
    config = Likeness(
        0.85, block_shingles=250_000 if join_strategy == "broadcast" else 4000
    )
    assert_rows(
        find_near_duplicates(make_corpus(spark, TEXTS), config),
        brute_force_near_dedup(TEXTS),
    )


@pytest.mark.parametrize(
    "texts",
    [{}, {1: None, 2: None, 3: generate_text(3, 50)}],
    ids=["no documents", "no links"],
)
def test_keeps_all_documents_when_there_are_no_duplicates(spark, texts):
    assert_rows(
        find_near_duplicates(make_corpus(spark, texts, untidy=False)),
        brute_force_near_dedup(texts),
    )


@pytest.mark.parametrize("links_per_task", [1000, 20])
def test_nodes_link_to_component_min_regardless_of_edge_order(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(classes, "LINKS_PER_TASK", links_per_task)
    chain = random.Random(0).sample(range(-3, 17), 20)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 110)),
        (200, 100),
    ]
    components = classes.link_to_component_min(
        spark.createDataFrame(edges, "node long, target long"), len(edges)
    )
    assert_rows(
        components.frame,
        [
            *((node, -3) for node in range(-2, 17)),
            *((n, 100) for n in [*range(101, 110), 200]),
        ],
    )


@pytest.mark.parametrize("make", [hashed_shingles, numbered_shingles])
def test_shingle_set_overlaps_and_sizes_match_reference(make):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "",
        "One",
        "a b c d",
        "a b c d e",
        "A  b\nc d e f a b c d e",
    ]
    shingles = make(pa.array(["left out", *texts]).slice(1), 5)
    for a, b in combinations(range(len(texts)), 2):
        assert len(np.intersect1d(shingles[a], shingles[b])) == len(
            get_shingles(texts[a]) & get_shingles(texts[b])
        )
    assert shingles.sizes.tolist() == [len(get_shingles(text)) for text in texts]


def sketch_pairs(num_shared, num_exclusive, num_pairs):
    hashes = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, num_shared + 2 * num_exclusive), dtype=np.uint64
    )
    paired_hashes = np.stack(
        [hashes[:, : num_shared + num_exclusive], hashes[:, num_exclusive:]], axis=1
    )
    shingles = Sets.of(
        paired_hashes.ravel(),
        lengths_to_offsets(np.full(2 * num_pairs, num_shared + num_exclusive)),
    )
    registers = hyperminhash.compute_registers(shingles)
    probabilities = hyperminhash.leading_zero_probabilities(shingles.sizes)
    estimates = [
        hyperminhash.estimate_jaccard(registers, probabilities, n, [n + 1])[0]
        for n in range(0, 2 * num_pairs, 2)
    ]
    return registers, np.array(estimates)


@pytest.mark.parametrize("scale", [1, 5, 100])
def test_pairs_at_threshold_share_lsh_band_and_exceed_jaccard_lower_bound(scale):
    registers, estimates = sketch_pairs(34 * scale, 3 * scale, 500)
    keys = hyperminhash.band_keys(registers, hyperminhash.choose_band_width(0.85, 1e-5))
    assert (keys[0::2] == keys[1::2]).any(axis=1).all()
    assert not (keys[0:-2:2] == keys[2::2]).any()
    assert estimates.min() > hyperminhash.jaccard_lower_bound(0.85)
    assert estimates.mean() == pytest.approx(0.85, abs=0.005)


def test_jaccard_estimate_corrects_for_collisions_between_disjoint_sets():
    registers, estimates = sketch_pairs(0, 600, 4000)
    collision_rate = (registers[0::2] == registers[1::2])[
        registers[0::2] != hyperminhash.EMPTY
    ].mean()
    assert collision_rate > 1e-4 and abs(estimates.mean()) < collision_rate / 4
