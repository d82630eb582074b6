"""Planted passages are found, changed words included, and clean text is left alone."""

from __future__ import annotations

import random

from vigilo.llm import decontamination

SCHEMA = "doc_id long, text string, item_id string, similarity string"
VOCABULARY = [f"wörd{i}" for i in range(500)] + ["the", "of"] * 40


def made_up(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=n)


def test_planted_items_are_found(spark):
    items = [(i, " ".join(made_up(i, 15 + i))) for i in range(20)] + [(90, None), (91, ""), (92, "two words"), (3, " ".join(made_up(3, 18)))]
    rows, expected = [], set()
    for i in range(60):
        words = made_up(1000 + i, 300 if i else 40_000)
        if i % 2 == 0:
            item = made_up(i % 20, 15 + i % 20)
            for k in random.Random(i).sample(range(len(item)), len(item) // 10):
                item[k] = "changed"
            at = random.Random(i).randrange(len(words))
            words[at:at] = [w.upper() + "," for w in item]
            expected.add((i, i % 20))
        rows.append((i, "\n".join(words), "x", "y"))
    rows += [(100, None, "", ""), (101, "", "", ""), (102, "two words", "", ""), (2, rows[2][1], "", ""), (None, "the of", "", "")]
    docs, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert len(found) == len(expected) + 1  # one document is there twice
    clean = decontamination.without_leaks(docs, benchmark)
    assert clean.schema == docs.schema
    assert sorted(r.doc_id or -1 for r in clean.collect()) == sorted(r[0] or -1 for r in rows if (r[0], (r[0] or 0) % 20) not in expected)


def test_parts_of_items_and_items_with_added_or_missing_words_are_found(spark):
    item, short = made_up(1, 59), [f"s{i}" for i in range(20)]
    before, after = made_up(2, 100), made_up(3, 100)
    passages = {
        1: item[:45], 2: item[:30] + ["added"] + item[30:], 3: item[20:33], 4: short[:10] + ["added"] + short[10:],
        5: short[:9] + short[11:], 6: short[:5] + ["added"] + short[5:13] + ["more"] + short[13:],
        7: item[:7], 8: short[:8], 9: item[::2], 10: item[:6] + after[:20] + item[6:12],
    }
    docs = spark.createDataFrame([(i, " ".join(before + p + after), "", "") for i, p in passages.items()], SCHEMA)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 1, 100), (2, 1, 100), (3, 1, 100), (4, 2, 100), (5, 2, 100), (6, 2, 100)}
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()) == [7, 8, 9, 10]


def test_large_benchmarks_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    items = [(i, " ".join(made_up(i, 20))) for i in range(12)]
    docs = spark.createDataFrame([(i, f"x {t} y", "", "") for i, t in items], SCHEMA)
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(12)]


def test_items_without_an_id_and_with_repeated_ids(spark):
    one, two, three = (" ".join(made_up(i, 30)) for i in (1, 2, 3))
    docs = spark.createDataFrame([(1, f"{one} {two} {three}", "", ""), (2, three, "", "")], SCHEMA)
    benchmark = spark.createDataFrame([(None, one), (7, two), (None, three), (7, three)], "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()]
    assert sorted(found, key=str) == [(1, 7), (1, None), (2, 7), (2, None)]


def test_shared_instructions_are_no_leaks():
    instruction = "choose the best answer to the question that follows below now"
    texts = [f"{instruction} {' '.join(made_up(i, 25))}" for i in range(200)]
    items = decontamination.Benchmark([*enumerate(texts), (500, instruction), (501, texts[3])])
    assert items.leaks(f"{' '.join(made_up(900, 200))} {instruction.replace('now', 'here')[:40]} {' '.join(made_up(901, 200))}") == []
    around = " ".join(made_up(902, 50))
    assert [leak[0] for leak in items.leaks(f"{around} {' '.join(made_up(3, 25))} {around}")] == [3, 501]
    assert [leak[0] for leak in items.leaks(f"{around} {texts[5]} {around}")] == [5, 500]


def test_empty_tables(spark):
    none, no_items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_leaks(none, no_items).count() == 0
    docs = spark.createDataFrame([(1, "a b c", "", "")], SCHEMA)
    assert decontamination.without_leaks(docs, no_items).count() == 1


def test_word_hashes_ignore_case_and_layout():
    one = decontamination.word_hashes("The CAT, sat")
    assert list(one) == list(decontamination.word_hashes("\n(the)cat\tSAT!"))
    assert len({*one, *decontamination.word_hashes("tac tas eht")}) == 6
    parts = ["word" + str(i) for i in range(300_000)]
    assert len(set(decontamination.word_hashes(" ".join(parts)).tolist())) == len(parts)
