"""Every document operator against its plain statement, over odd rows."""

import brute
import pytest
from samples import CLASHING, documents, frame, rows_of, tables

from spendtrail.llm import decontamination, line_dedup, mixing, quality_rules, repeated_passages, simhash

ROWS = documents()
TEXTS = [row[:2] for row in ROWS]
ITEMS = [(1, "one Two"), (2, "Three"), (3, None), (4, " ".join(TEXTS[0][1].split()[22:40])), (5, " ".join(TEXTS[0][1].split()[25:37])), (None, "10"), (4, "")]
EMPTY_OK = {
    "passages": repeated_passages.passage_dedup, "lines": line_dedup.line_dedup, "mix": mixing.source_mix,
    "groups": simhash.near_duplicate_groups, "quality": quality_rules.document_quality, "benchmark": decontamination.benchmark_overlap}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    items = spark.createDataFrame(ITEMS, "item_id: bigint, text: string")
    return tables(spark, tmp_path_factory.mktemp("corpus"), documents=frame(spark, ROWS, CLASHING), benchmark=items)


@pytest.mark.parametrize("query, expected", [
    (repeated_passages.passage_dedup, lambda: brute.without_repeats(TEXTS)),
    (line_dedup.line_dedup, lambda: brute.line_dedup(TEXTS)),
    (simhash.near_duplicate_groups, lambda: brute.near_duplicate_groups(TEXTS)),
    (decontamination.benchmark_overlap, lambda: brute.benchmark_overlap(TEXTS, ITEMS)),
])
def test_equals_plain_statement(spark, folder, query, expected):
    assert rows_of(query(spark, folder)) == sorted(expected(), key=repr)


def test_text_statistics(spark, folder):
    found = quality_rules.document_quality(spark, folder).drop("distance", "kept")
    assert rows_of(found) == sorted(brute.text_statistics(TEXTS), key=repr)


@pytest.mark.parametrize("name", EMPTY_OK)
def test_empty_tables(spark, tmp_path, name):
    items = spark.createDataFrame([], "item_id: bigint, text: string")
    empty = tables(spark, tmp_path, documents=frame(spark, []), benchmark=items)
    assert EMPTY_OK[name](spark, empty).collect() == []


def test_no_benchmark_hits_nothing(spark):
    nothing = spark.createDataFrame([], "item_id: bigint, text: string")
    assert decontamination.without_benchmark(frame(spark, ROWS), nothing).count() == len(ROWS)


def test_items_are_listed_once_for_a_shared_phrase(spark):
    phrase = " ".join(f"w{i}" for i in range(12))
    items = spark.createDataFrame([(i, phrase) for i in range(50)] + [(50, phrase + " end")], "item_id: bigint, text: string")
    hits, listed = decontamination.benchmark_hits(frame(spark, [(i, f"{i} {phrase}", "en", "a") for i in range(40)]), items)
    assert [r["items"] for r in listed.collect()] == [list(range(51))] and {r.n_hit for r in hits.collect()} == {12}


def test_filters_keep_columns_and_choose_rows(spark):
    docs = frame(spark, ROWS, CLASHING)
    items = spark.createDataFrame(ITEMS, "item_id: bigint, text: string")
    clean = decontamination.without_benchmark(docs, items)
    assert clean.columns == docs.columns and {r["n_words"] for r in clean.collect()} == {"own n_words"}
    hit = [x[-1] for x in brute.benchmark_overlap(TEXTS, ITEMS)]
    assert rows_of(clean.select("doc_id", "text")) == sorted((t for t, h in zip(TEXTS, hit) if not h), key=repr)

    single = simhash.without_near_duplicates(docs)
    groups = {group for _, _, group in brute.near_duplicate_groups(TEXTS)}
    assert single.columns == docs.columns and sorted(r["doc_id"] for r in single.collect()) == sorted(groups)


def test_mix_meets_targets_and_repeats(spark, folder):
    mix = rows_of(mixing.source_mix(spark, folder))
    assert mix == rows_of(mixing.source_mix(spark, folder)) and len(mix) == len(ROWS)
    sizes = {}
    for row in ROWS:
        sizes[row[3]] = sizes.get(row[3], 0) + len(brute.SPACE_WORD.findall(row[1] or ""))
    targets = brute.source_targets(sizes)
    taken = {}
    for _, size, source_size, target, words in mix:
        assert words in (0, size, 2 * size, 3 * size)
        taken[source_size, round(target, 6)] = taken.get((source_size, round(target, 6)), 0) + words
    assert set(taken) == {(sizes[s], round(targets[s], 6)) for s in sizes}
    # One source is mostly a single text of 20,000 words, which can only be taken whole.
    assert all(abs(words - target) <= (10_000 if size > 20_000 else 1) for (size, target), words in taken.items())


def test_chosen_lengths_add_up_to_the_word():
    import numpy as np
    rng = np.random.default_rng(4)
    for budget in (1, 777, 123_456, 900_001):
        sizes = np.unique(rng.integers(1, 3000, 500))
        counts = rng.integers(1, 9, len(sizes))
        taken = mixing.chosen_counts(budget, sizes, counts, 3)
        assert (taken <= counts).all() and abs(int((taken * sizes).sum()) - budget) <= (0 if budget > 700 else sizes[0])


def test_knapsack_fills_the_budget():
    assert sum(n * s for n, s in zip(mixing.knapsack(23, [5, 7, 9], [2, 1, 5]), [5, 7, 9])) == 23
    assert mixing.knapsack(4, [5, 7], [2, 1]) == [0, 0]
    assert mixing.knapsack(100, [3, 4], [2, 3]) == [2, 3]


def test_line_index_is_reversible(spark):
    first, second = frame(spark, ROWS[:50]), frame(spark, ROWS[50:])
    both = line_dedup.with_documents(line_dedup.line_index(first, 4), second)
    assert rows_of(both.counts) == rows_of(line_dedup.line_index(frame(spark, ROWS), 4).counts)
    undone, alone = line_dedup.without_documents(both, first), line_dedup.line_index(second, 4)
    assert rows_of(undone.counts) == rows_of(alone.counts)
    assert rows_of(line_dedup.without_frequent_lines(second, undone)) == rows_of(line_dedup.without_frequent_lines(second, alone))


def test_cuckoo_filter_keeps_what_it_is_given():
    import numpy as np
    hashes = np.random.default_rng(1).integers(-2**63, 2**63 - 1, line_dedup.SHARD_LINES)
    kept = line_dedup.CuckooFilter()
    kept.add(hashes)
    assert kept.has(hashes).all()
    kept.remove(hashes[:40_000])
    assert kept.has(hashes[40_000:]).all() and kept.has(hashes[:40_000]).mean() < 0.01


def test_quality_rejects_outliers_and_keeps_the_rest(spark):
    import random
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(3000)]
    plain = [(i, " ".join(draw.choices(words, k=draw.randint(60, 400))), "en", "a") for i in range(200)]
    junk = [(1000 + i, " ".join(w + "###" for w in draw.choices(words, k=100)), "en", "a") for i in range(60)]  # made-up spam
    verdicts = {r.doc_id: r.kept for r in quality_rules.quality_verdicts(frame(spark, plain + junk)).collect()}
    assert all(verdicts[i] for i in range(200)) and not any(verdicts[1000 + i] for i in range(60))


def test_quality_rejects_fragments(spark):
    import random
    draw = random.Random(7)
    words = ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(3000)]
    plain = [(i, " ".join(draw.choices(words, k=draw.randint(60, 400))), "en", "a") for i in range(100)]
    letters = "abcdefghijklmnopqrstuvwxyz"
    pieces = [(200, " ".join("".join(draw.choices(letters, k=draw.randint(1, 2))) for _ in range(150)), "en", "a")]  # made-up broken text
    pieces += [(201, "\n".join(str(n) for n in draw.sample(range(100), 90)), "en", "a")]  # a made-up column of numbers
    verdicts = quality_rules.quality_verdicts(frame(spark, plain + pieces)).collect()
    assert not any(r.base_failed for r in verdicts) and {r.doc_id for r in verdicts if r.kept} == set(range(100))


def test_quality_judges_small_sources_and_languages(spark):
    import random
    draw = random.Random(6)
    words = ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(3000)]
    places = [("en", f"source {i}") for i in range(20)] + [("de", "a"), (None, None)]  # 3 documents each
    plain = [(i, " ".join(draw.choices(words, k=draw.randint(60, 400))), *places[i % 22]) for i in range(66)]
    junk = [(100 + i, " ".join(w + "#" for w in draw.choices(words, k=100)), *place) for i, place in enumerate(places[18:])]  # made-up spam
    verdicts = quality_rules.quality_verdicts(frame(spark, plain + junk)).collect()
    assert {r.doc_id for r in verdicts if r.kept} == set(range(66)) and all(r.distance is not None for r in verdicts)


def test_robust_estimates_ignore_outliers(spark):
    import numpy as np
    rng, names = np.random.default_rng(9), list(quality_rules.FEATURES)
    spread = np.array([[1, 0.5, 0, 0], [0.5, 1, 0, 0], [0, 0, 4, 1], [0, 0, 1, 2]])
    values = np.vstack([rng.multivariate_normal([1, 2, 3, 4], spread, 3000), rng.normal(40, 1, (900, 4))])

    half, near = (len(values) + 5) // 2, values[np.argsort(((values - np.median(values, 0)) ** 2).sum(1))]
    for _ in range(100):  # the estimate on sorted distances
        centre, covariance = near[:half].mean(0), np.cov(near[:half].T, bias=True)
        near = values[np.argsort(np.einsum("ij,jk,ik->i", values - centre, np.linalg.inv(covariance), values - centre))]
    rows = spark.createDataFrame([(1, *map(float, v)) for v in values], "pool: int, " + ", ".join(f"{n}: double" for n in names))
    found = quality_rules.robust_pools(rows).first()
    assert found.n == len(values) and np.abs(np.array([found[f"m{i}"] for i in range(4)]) - centre).max() < 0.1
    diagonal = np.array([found[f"c{i}{i}"] for i in range(4)])
    ratio = diagonal / np.diag(covariance)
    assert ratio.max() / ratio.min() < 1.25 and (diagonal > np.diag(spread) * 0.7).all() and (diagonal < np.diag(spread) * 1.8).all()


def test_quality_changes_gradually_with_a_source(spark):
    import random
    draw = random.Random(11)
    words = ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(3000)]
    text = lambda extra: " ".join(w + "#" * (draw.random() < extra) for w in draw.choices(words, k=200))
    others = [(i, text(0), "en", "plain") for i in range(300)]
    odd = (999, text(0.6), "en", "listings")
    listings = [(1000 + i, text(0.2), "en", "listings") for i in range(60)]
    found = []
    for n in (20, 30, 39, 40, 41, 60):
        verdicts = quality_rules.quality_verdicts(frame(spark, [*others, odd, *listings[:n]])).collect()
        assert all(r.kept for r in verdicts if r.doc_id != 999)
        found.append(next(r.distance for r in verdicts if r.doc_id == 999))
    assert all(abs(a - b) < 0.35 * max(a, b) for a, b in zip(found, found[1:])), found


def test_close_pairs_equal_brute_force():
    import numpy as np
    rng = np.random.default_rng(2)
    codes = np.unique(rng.integers(0, 2**64, 40, dtype=np.uint64)[:, None] ^ (np.uint64(1) << rng.integers(0, 64, (40, 30), dtype=np.uint64)))
    groups = np.sort(rng.integers(0, 3, len(codes)))
    order = np.lexsort([simhash.gray_rank(codes), groups])
    codes, groups = codes[order], groups[order]
    found = {(int(a), int(b)) for left, right in simhash.close_pairs(codes, groups, 2) for a, b in zip(left, right)}
    assert found == {(i, j) for j in range(len(codes)) for i in range(j) if groups[i] == groups[j] and int(codes[i] ^ codes[j]).bit_count() <= 2}


def test_budget_of_long_documents_is_filled():
    import random

    import numpy as np

    assert (mixing.chosen_counts(29146, np.array([14575, 29146, 47801]), np.array([1, 1, 1]), 1) == [0, 1, 0]).all()
    draw = random.Random(8)
    for _ in range(60):
        sizes = draw.sample(range(9_000, 400_000), draw.randint(2, 11))
        budget = draw.randint(max(sizes), sum(sizes) - 1)
        sums = {0}
        for size in sizes:
            sums |= {total + size for total in sums}
        found = mixing.chosen_counts(budget, np.array(sizes), np.ones(len(sizes), np.int64), 1)
        assert found.max() <= 1
        assert abs(budget - int((found * sizes).sum())) <= min(abs(budget - total) for total in sums if total <= budget) + len(sizes) * budget / 8192


def test_repeated_words_of_a_long_text(spark):
    words = " ".join(f"w{i:x}" for i in range(300_000))
    given = spark.createDataFrame([(words,), (words + " w1 w2 w3",)], "text: string")
    found = [r.n_repeat_words for r in quality_rules.text_statistics(given).orderBy("n_words").collect()]
    assert found == [0, 6]
