"""Operators that judge, change, search or batch single texts."""

from __future__ import annotations

import itertools
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from starweave.llm import queries
from starweave.llm.edit_match import find_items
from starweave.llm.fair_toxicity import learn_toxicity, score_toxicity, swapped
from starweave.llm.feistel_pseudonyms import luhn_digit, permute, pseudonymise, pseudonymise_documents
from starweave.llm.length_buckets import best_boundaries, pack_by_length, word_count
from starweave.llm.style_divergence import learn_references, measure_quality
from starweave.llm.zstd_language import identify_language, learn_dictionaries

ODD = [(90, None), (91, ""), (92, " \n "), (93, "12 34 !?"), (None, "some words"), (91, "")]


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"id": F.lit(1), "score": F.lit("x"), "n_words": F.lit(2), "t": F.lit(3), "i": F.lit(4)})


def test_language_of_held_out_texts(spark, sf0001):
    found = queries.document_languages(spark, sf0001)
    known = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "lang")
    held = found.where("held_out AND lang_pred <> 'und'").join(known.where("lang IS NOT NULL"), "doc_id")
    assert held.where("lang = lang_pred").count() > 0.9 * held.count() > 0


def test_language_of_odd_texts(spark):
    known = {"aa": b"lorem ipsum dolor", "bb": b"quick brown fox"}
    got = identify_language(table(spark, ODD), known).collect()
    assert len(got) == len(ODD)
    assert all((r.lang_pred, r.score) == ("und", 0) for r in got if r.doc_id is not None)
    nothing = table(spark, []).withColumn("lang", F.lit(None).cast("string"))
    assert learn_dictionaries(nothing) == {}
    assert identify_language(nothing, {}).count() == 0


def test_quality_counts_equal_brute_force(spark):
    draw = random.Random(1)
    rows = [*ODD, *((i, "".join(draw.choice(["a", "bé ", "the ", "\n", "# ", "日 ", "x|y "]) for _ in range(300)))
                    for i in range(20))]
    docs = table(spark, rows)
    got = measure_quality(docs, learn_references(docs.withColumn("lang", F.lit("en")))).collect()

    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(repeated), len(words) < 50 or 2 * len(repeated) > len(words))

    assert sorted(map(str, ((r.doc_id, *r[1:7]) for r in got))) == sorted(str((i, *counts(t))) for i, t in rows)
    assert not any(r.kept for r in got if r.base_failed)


def test_permutation_is_a_bijection():
    for size in (1, 2, 10, 97, 1000):
        new = [permute(v, size, b"key", "kind") for v in range(size)]
        assert sorted(new) == list(range(size))
        assert [permute(v, size, b"key", "kind", back=True) for v in new] == list(range(size))


def test_pseudonyms_keep_their_format_link_and_reverse(spark):
    # Card number, date, phone number and addresses are made up for the test.
    card = "411111111111111" + luhn_digit("411111111111111")
    text = f"Card {card}, born 1980-02-29, mail jane.doe7@example.com from 192.168.3.4 or +1 555 010 4477."
    new, count = pseudonymise(text, b"key")
    assert count >= 4 and card not in new and "jane.doe7" not in new and "1980-02-29" not in new
    assert pseudonymise(new, b"key", back=True)[0] == text
    changed = re.search(r"Card (\d{16})", new)[1]
    assert luhn_digit(changed[:-1]) == changed[-1]
    got = pseudonymise_documents(table(spark, [(1, f"a {card}"), (2, f"b {card}"), *ODD]), "k").collect()
    by_id = {r.doc_id: r.text for r in got}
    assert by_id[1][2:] == by_id[2][2:] != card
    assert by_id[90] is None and by_id[93] == "12 34 !?" and len(got) == 2 + len(ODD)


def test_pseudonyms_of_day_first_dates_and_unseparated_phone_numbers():
    # Dates and phone numbers are made up for the test.
    for date in ("25/12/2020", "13/01/1900", "31/12/2099", "12/25/2020", "05/06/1999"):
        new, count = pseudonymise(f"le {date}.", b"key")
        assert count == 1 and date not in new and pseudonymise(new, b"key", back=True)[0] == f"le {date}."
        assert (int(new[3:5]) > 12) == (int(date[:2]) > 12)
    assert pseudonymise("31/02/2020", b"key") == ("31/02/2020", 0)
    for same in (("+1 (555) 123-4567", "+15551234567", "+1.555.123.4567"), ("+44 20 7946 0958", "+442079460958"),
                 ("+353 1 234 5678", "+35312345678"), ("+33 1 23 45 67 89", "+33123456789")):
        new = [pseudonymise(phone, b"key")[0] for phone in same]
        assert len({re.sub(r"\D", "", n) for n in new}) == 1 and new[0] != same[0]
        assert [pseudonymise(n, b"key", back=True)[0] for n in new] == list(same)


def test_boundaries_waste_least_padding():
    draw = random.Random(3)
    for _ in range(30):
        lengths = sorted(draw.sample(range(1, 60), 7))
        counts = [draw.randrange(1, 9) for _ in lengths]
        cost = lambda ends: sum(n * (min(e for e in ends if e >= x) - x) for x, n in zip(lengths, counts, strict=True))
        least = min(cost((*ends, lengths[-1])) for ends in itertools.combinations(lengths[:-1], 2))
        found = best_boundaries(lengths, counts, 3)
        assert len(found) <= 3 and cost(found) == least


def test_batches_hold_every_row_within_their_budget(spark):
    draw = random.Random(4)
    rows = [*ODD, (50, "w " * 5000), *((i, "w " * draw.choice([3, 3, 3, 40, 90, 200])) for i in range(400))]
    got = pack_by_length(table(spark, rows), word_count("text"), batch_tokens=1000).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, _ in rows)
    batches: dict[str, list] = {}
    for r in got:
        assert r.padded_length >= r.n_tokens
        batches.setdefault(r.batch_id, []).append(r.padded_length)
    assert all(len(set(b)) == 1 and (len(b) == 1 or sum(b) <= 1000) for b in batches.values())
    assert pack_by_length(table(spark, []), word_count("text")).count() == 0


def test_items_with_changes_equal_edit_distance(spark):
    draw = random.Random(6)
    item = lambda: "".join(draw.choice("abcdef ghij") for _ in range(60)).strip()
    items = [(k, item()) for k in range(12)]
    rows = list(ODD)
    for k, (_, text) in enumerate(items):
        for edits in (0, 2, 5, 9, 20):
            changed = list(text)
            for _ in range(edits):
                changed[draw.randrange(len(changed))] = draw.choice(["", "q", "xy"])
            rows.append((100 * k + edits, f"before {''.join(changed).upper()} after"))

    def distance(part, text):
        row = [0] * (len(text) + 1)
        for i, x in enumerate(part, 1):
            last, row = row, [i]
            for j, y in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return min(row)

    plain = lambda t: " ".join((t or "").lower().split())
    want = {(i, k, d) for i, t in rows for k, text in items
            if (d := distance(plain(text), plain(t))) <= int(0.1 * len(plain(text)))}
    known = spark.createDataFrame([*items, items[0], (77, None), (78, " ")], "item_id long, text string")
    got = find_items(table(spark, rows), known, error_share=0.1).collect()
    assert {tuple(r) for r in got} == want and len(want) >= 24
    assert find_items(table(spark, rows), known.limit(0)).count() == 0
    assert find_items(table(spark, []), known).count() == 0


def test_toxicity_does_not_follow_group_terms(spark):
    # Made-up sentences: the toxic ones name one group far more often than the others do.
    draw = random.Random(7)
    plain = ["river", "garden", "music", "school", "bread", "winter", "market", "window"]
    rows, labels = [], []
    for i in range(600):
        toxic = i % 2
        words = draw.choices(plain, k=8) + (["vile", "scum"] if toxic and draw.random() < 0.6 else [])
        if draw.random() < (0.8 if toxic else 0.1):
            words.append("muslims")
        rows.append((i, " ".join(draw.sample(words, len(words)))))
        labels.append((i, toxic))
    known = spark.createDataFrame([*labels, (3, 1), (None, 1), (5000, None)], "doc_id long, toxic int")
    model = learn_toxicity(table(spark, [*rows, *ODD]), known)
    assert swapped("a muslim garden", (("muslim", "jewish"),)) == "a jewish garden"
    asked = [(1, "muslims music in the garden"), (2, "vile scum"), *ODD]
    score = {r.doc_id: r.score for r in score_toxicity(table(spark, asked), model).collect()}
    careless = learn_toxicity(table(spark, rows), known, counterfactual_weight=0.0)
    assert score_toxicity(table(spark, asked[:1]), careless).first().score > score[1] + 0.1
    assert score[2] > 0.7 > 0.5 > score[1]
    assert score[90] == score[91] and all(0 <= s <= 1 for s in score.values())


def test_toxicity_without_labels_scores_all_alike(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = learn_toxicity(table(spark, ODD), none)
    assert len({r.score for r in score_toxicity(table(spark, ODD), model).collect()}) == 1


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_toxicity_of_held_out_texts(spark, scale, request):
    folder = request.getfixturevalue(scale)
    found = queries.document_toxicity(spark, folder).where("held_out")
    known = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL").select("doc_id", "toxic")
    judged = found.join(known.dropDuplicates(["doc_id"]), "doc_id")
    assert judged.where("toxic = predicted").count() >= 0.85 * judged.count()


def test_only_valid_cards_and_whole_mail_addresses_change():
    """Made-up values: a timestamp in milliseconds is no card; an address keeps its case."""
    assert pseudonymise("at 1609459200001 sharp", b"key") == ("at 1609459200001 sharp", 0)
    for mail in ("Jane.Doe7@Example.org", "a@b.co", "_x-1@b.co"):
        new, count = pseudonymise(f"to {mail}, now", b"key")
        assert count == 1 and mail not in new and mail.split("@")[1] in new
        assert pseudonymise(new, b"key", back=True)[0] == f"to {mail}, now"


def test_a_word_of_a_million_letters_takes_no_time():
    start = time.monotonic()
    assert pseudonymise("a" * 1_000_000 + " 1", b"key")[1] == 0
    assert time.monotonic() - start < 5


def test_equal_headers_do_not_fill_the_dictionaries(spark):
    """Made-up texts of two languages behind one long header."""
    draw = random.Random(6)
    vowels = {"aa": ["ba", "da", "ga", "ma"], "oo": ["po", "to", "ko", "no"]}
    words = lambda lang, n: " ".join("".join(draw.choice(vowels[lang]) for _ in range(3)) for _ in range(n))
    rows = [(i, "licence header text " * 60 + words(lang, 900), lang) for i in range(60) for lang in [["aa", "oo"][i % 2]]]
    known = learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(i, words(["aa", "oo"][i % 2], 20)) for i in range(20)] + [(20, "12 \u00b2")]
    got = identify_language(spark.createDataFrame(asked, "doc_id long, text string"), known).collect()
    assert [r.lang_pred for r in sorted(got)] == ["aa", "oo"] * 10 + ["und"]
