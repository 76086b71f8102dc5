"""Text operators against brute force on small rows made up for the tests, odd ones included."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from corsia.llm import repeats
from corsia.llm.components import connected_components
from corsia.llm.jobs import KEY_SETTING, documents_without_repeats, pseudonym_key, taken_words
from corsia.llm.language_id import identify_languages
from corsia.llm.language_model import PRIOR, automaton_of, grams_of, score_texts, tokens_of, walked
from corsia.llm.mixing import mix, mixed_texts
from corsia.llm.pseudonyms import pseudonymise, pseudonymised
from corsia.llm.quality_rules import judge_quality, text_measures
from corsia.llm.repeats import remove_repeats
from corsia.llm.simhash import fingerprint_links, near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    """Random words, copies with small changes, a periodic text, and null, empty and blank ones."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgé", k=draw.randint(1, 6))) for _ in range(300)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    base = text(400)
    shared = text(120)
    out = [None, "", " \t\n", "one", "One two", base, base, base.replace("a", "b", 1), base[:900] + text(60), text(90) + shared + text(90),
           text(20) + shared + text(70), "ab " * 400, "x" * 3000, text(5000)]
    return out + [text(draw.randint(30, 200)) for _ in range(20)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 0, "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _check_repeats(found, texts, length=400):
    """Compare kept bytes and removed runs with every window of every text."""
    seen = collections.Counter()
    for t in texts:
        seen.update(t[p:p + length] for p in range(len(t) - length + 1))
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        gone = bytearray(len(t))
        for p in range(len(t) - length + 1):
            if seen[t[p:p + length]] > 1:
                gone[p:p + length] = b"\1" * length
        assert bytes(found[i]["kept"]) == bytes(b for b, x in zip(t, gone) if not x)
        assert [(r["start"], r["stop"]) for r in found[i]["removed"]] == [m.span() for m in re.finditer(b"\1+", bytes(gone))]


@pytest.mark.parametrize("most", [512, 3])
def test_repeats_equal_brute_force(docs, nothing, most, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_VARIANTS", most)
    found = {r["doc_id"]: r for r in remove_repeats(docs, 400).collect()}
    _check_repeats(found, [(t or "").encode() for t in _texts()])
    assert remove_repeats(nothing).count() == 0


def test_a_passage_with_many_surroundings_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_VARIANTS", 4)
    draw = random.Random(8)
    text = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    shared = text(900)
    texts = []
    for _ in range(60):
        start = draw.randrange(500)
        passage = list(shared[start:start + draw.randint(380, 500)])
        if draw.random() < 0.5:
            passage[draw.randrange(len(passage))] = "#"
        texts.append(text(draw.randint(0, 300)) + "".join(passage) + text(draw.randint(0, 300)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    _check_repeats({r["doc_id"]: r for r in remove_repeats(docs).collect()}, [t.encode() for t in texts])


def test_texts_without_or_with_the_same_id_lose_their_own_passages(spark):
    shared, other = "ab cd" * 100, "".join(map(str, range(400)))
    rows = [(None, f"{shared}!"), (1, f"?{shared}"), (1, other), (1, other[:390]), (2, f"{other} end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in remove_repeats(docs).collect()}
    assert found == {(None, 501, b"!"), (1, 501, b"?"), (1, len(other), b""), (1, 390, other[:390].encode()), (2, len(other) + 4, b" end")}


def test_long_texts_reach_python_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    texts = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.col("id").cast("string"), 1000).alias("text"))
    assert remove_repeats(texts).count() == 3000

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], names=["size"])

    assert texts.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] < 5_000_000


def test_simhash_groups_equal_brute_force(docs, nothing):
    prints = []
    for t in _texts():
        words = (t or "").encode().lower().split()
        width = min(4, len(words)) or 1
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + width]), 42) for i in range(len(words) - width + 1)]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    found = {r["doc_id"]: (r["bits"] % (1 << 64), r["component_id"]) for r in near_duplicates(docs).collect()}
    assert found == {i: (p, group[i]) for i, p in enumerate(prints)}
    assert near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_fingerprint_links_equal_brute_force(spark, distance):
    draw = random.Random(distance)
    hubs = [h ^ flip for h in (draw.getrandbits(61) for _ in range(12)) for flip in (0, 1 << 62)]  # pairs with neighbours of their own
    prints = sorted({hub ^ flip for hub in hubs for flip in (0, *(1 << b for b in draw.sample(range(62), 10)))})
    group = list(range(len(prints)))
    for _ in prints:
        new = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= distance) for a in prints]
        if new == group:
            break
        group = new
    nodes = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "bits long, node long")
    found = {r["node"]: r["component"] for r in connected_components(fingerprint_links(nodes, distance)).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == group


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_mix_meets_targets_and_repeats_itself(docs, nothing):
    sizes, pieces = mix(docs, block_words=4)
    taken = {r["doc_id"]: r["n"] for r in pieces.groupBy("doc_id").agg(F.sum("n_words").alias("n")).collect()}
    by_source = collections.defaultdict(lambda: [0, 0.0])
    for r in sizes.collect():
        words = len(WORD.findall(_texts()[r["doc_id"]] or ""))
        assert r["size"] == words and taken.get(r["doc_id"], 0) <= 2 * words
        by_source[r["source"]][0] += taken.get(r["doc_id"], 0)
        by_source[r["source"]][1] = r["target"]
    assert all(abs(n - target) <= 8 for n, target in by_source.values())
    assert sorted(pieces.collect()) == sorted(mix(docs, block_words=4)[1].collect())
    mixed = mixed_texts(docs, pieces)
    assert mixed.columns == docs.columns
    assert {r["doc_id"]: len(WORD.findall(r["text"])) for r in mixed.collect()} == taken
    assert mix(nothing)[1].count() == 0


def test_rows_of_one_id_share_what_the_mix_takes(spark):
    rows = [(1, "a b c d " * 25, "x"), (1, "a b c d " * 25, "x"), (1, "e f", None), (None, "g " * 40, "x"), (2, "h " * 500, "y")]
    sizes, pieces = mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_words=4)
    found = taken_words(sizes, pieces).collect()
    assert len(found) == len(rows) and all(0 <= r["taken"] <= 2 * r["size"] for r in found)
    assert sum(r["taken"] for r in found) == pieces.agg(F.sum("n_words")).first()[0]


def test_a_document_taken_whole_keeps_its_white_space(spark):
    text = " One  two\tthree\n\nfour five six seven "
    docs = spark.createDataFrame([(1, text), (2, "a b c d")], "doc_id long, text string")
    pieces = spark.createDataFrame([(1, 0, 0, 2), (1, 0, 2, 3), (1, 0, 5, 2), (2, 0, 0, 1), (2, 0, 2, 2), (2, 1, 0, 1)],
                                   "doc_id long, pass long, first_word long, n_words long")
    assert {r["doc_id"]: r["text"] for r in mixed_texts(docs, pieces).collect()} == {1: text, 2: "a  c d a "}


def test_measures_equal_brute_force(docs, nothing):
    found = {r["doc_id"]: r for r in text_measures(docs).collect()}
    for i, t in enumerate(_texts()):
        words = WORD.findall(t or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
    assert text_measures(nothing).count() == 0


def test_rules_single_out_poor_documents_and_need_labels(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    rows = [(i, " ".join(word() + ("%%" if i % 4 == 0 else "") for _ in range(80)), i % 4 and 1) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    judged = judge_quality(docs, docs.where("doc_id < 300").select("doc_id", "quality")).select("doc_id", "kept").collect()
    assert all(r["kept"] == (r["doc_id"] % 4 != 0) for r in judged)
    assert judge_quality(docs, docs.limit(0).select("doc_id", "quality")).where("not kept").count() == 0


def test_mail_boxes_of_any_alphabet_and_length_change(spark):
    # Mail addresses made up for the test.
    for box in ("иван", "ΜΑΡΙΑ", "é", "x", "7", "a.b"):
        new, count = pseudonymised(f"to {box}@mail.test", b"key")
        changed = new.removeprefix("to ").removesuffix("@mail.test")
        assert count == 1 and changed != box and len(changed) == len(box) and changed.islower() == box.islower()
    singles = {pseudonymised(f"{c}@mail.test", b"key")[0] for c in "abcdefghijklmnopqrstuvwxyz"}
    assert len(singles) == 26


def test_a_session_without_a_key_gets_a_random_one(spark):
    spark.conf.unset(KEY_SETTING)
    key = pseudonym_key(spark)
    assert len(key) == 64 and pseudonym_key(spark) == key
    spark.conf.unset(KEY_SETTING)
    assert pseudonym_key(spark) != key


def test_numbers_and_fractions_are_no_language(spark):
    rows = [(1, "der Hund und die Katze " * 9, "de"), (2, "the dog and the cat " * 9, "en"), (3, "12 ½ ² ³ ٣", None), (4, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, docs).collect()}
    assert found == {1: "de", 2: "en", 3: "und", 4: "und"}


def test_pseudonyms_keep_formats_and_links(docs, nothing):
    # All values are made up for the test.
    text = "mail ann.b7@mail.example on 2024-02-29 (29/02/2024), card 4111 1111 1111 1111, not 4111 1111 1111 1112, +1 (212) 555-0100, 10.0.0.255 v1.2"
    new, count = pseudonymised(text, b"key")
    assert count == 6 and pseudonymised(f"{text} {text}", b"key") == (f"{new} {new}", 12)
    assert new != pseudonymised(text, b"other")[0] and "4111 1111 1111 1112" in new and new.endswith("v1.2")
    iso, day = re.search(r"(\d{4}-\d\d-\d\d) \((\d\d/\d\d/\d{4})\)", new).groups()
    assert iso == "-".join(reversed(day.split("/")))
    digits = [int(c) for c in re.search(r"card ([\d ]+),", new)[1] if c.isdigit()]
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
    found = pseudonymise(docs, "key")
    assert found.where("n_replaced > 0").count() == 0 and sorted(map(str, found.drop("n_replaced").collect())) == sorted(map(str, docs.collect()))
    assert pseudonymise(nothing, "key").count() == 0


@pytest.mark.parametrize("value", ["4111 1111 1111 1111", "4111-1111-1111-1111", "3782 822463 10005", "ES91 2100 0418 4502 0005 1332", "GB82WEST12345698765432"])
def test_cards_and_accounts_are_found_beside_other_numbers(value):
    # All values are made up for the test.
    alone = pseudonymised(value, b"key")[0]
    assert alone != value
    for before, after in (("", " 123"), ("", " 12/26"), ("12 ", ""), ("7 ", " 123"), ("", " BIC CAIXESBB"), ("AB12 ", " 99")):
        assert pseudonymised(before + value + after, b"key") == (before + alone + after, 1)


@pytest.mark.parametrize("name", ["password=", "access_token=", "client_secret: ", "DB_PASSWORD=", "aws_secret_access_key = ", "apiKey="])
def test_credentials_are_replaced_whole(name):
    # All values are made up for the test.
    for value in ("eyJhbGciOi.eyJzdWIiOiIx.c2lnbmF0dXJl", "k3Y" * 200, "pa$$w0rd!x%y"):
        new = pseudonymised(f"{name}{value}", b"key")[0].removeprefix(name)
        assert len(new) == len(value) and all(new[i:i + 5] != value[i:i + 5] for i in range(0, len(value) - 4, 5))
        assert pseudonymised(f"set {name}{value}, then go", b"key") == (f"set {name}{new}, then go", 1)
        assert pseudonymised(f'{name}"{value}" then', b"key") == (f'{name}"{new}" then', 1)
    assert "horse" not in pseudonymised(f'{name}"correct horse"', b"key")[0]


def test_telephone_numbers_and_timestamps_in_every_form():
    # All values are made up for the test.
    digits = lambda text: re.sub(r"\D", "", text)
    for forms in (["+15551234567", "+1 555 123 4567", "+1 (555) 123-4567"], ["+33 1 23 45 67 89", "+33123456789", "+33.1.23.45.67.89"],
                  ["01 23 45 67 89", "01.23.45.67.89"], ["+49 30 12 34 56"], ["+4930123456"]):
        found = [pseudonymised(f"call {form} now", b"key") for form in forms]
        assert all(n == 1 and form not in new for form, (new, n) in zip(forms, found, strict=True))
        assert len({digits(new) for new, _ in found}) == 1
    day = pseudonymised("2024-02-29", b"key")[0]
    for rest in ("T10:00:00", "T10:00:00Z", "T10:00:00.5+01:00", " 10:00"):
        assert day != "2024-02-29" and pseudonymised(f"at 2024-02-29{rest}", b"key") == (f"at {day}{rest}", 1)


def _chance(seen, context, word):
    """Probability of ``word`` after ``context`` from the counts of all n-grams, by the definition."""
    if not context:
        return (seen[word,] + 1) / (sum(c for g, c in seen.items() if len(g) == 1) + sum(len(g) == 1 for g in seen) + 1)
    return (seen[*context, word] + PRIOR * _chance(seen, context[1:], word)) / (seen[context] + PRIOR)


def test_model_scores_known_text_best_and_adds_up(docs, nothing):
    texts = [[*(t or "").encode().lower().split(), b"\n"] for t in _texts()]
    found = {r["doc_id"]: r for r in score_texts(docs, F.lit(True), block_bytes=9000).collect()}
    seen = collections.Counter(tuple(t[i:i + n]) for t in texts for n in (1, 2, 3) for i in range(len(t) - n + 1))
    kinds = [g[0] for g in seen if len(g) == 1]
    unit = math.log10(sum(map(len, texts)) + len(kinds) + 1)
    assert len(found) == len(texts)
    for i, words in enumerate(texts):
        assert found[i]["n_tokens"] == found[i]["n_known"] == len(words)
        assert math.isclose(found[i]["base_score"], sum(math.log10(seen[w,] + 1) - unit for w in words), rel_tol=1e-9)
    assert sum(r["score"] for r in found.values()) > sum(r["base_score"] for r in found.values())
    for i in (0, 3, 4, 11, 14, 15):
        expected = sum(math.log10(_chance(seen, tuple(texts[i][max(0, k - 2):k]), w)) for k, w in enumerate(texts[i]))
        assert math.isclose(found[i]["score"], expected, rel_tol=1e-9)
    for context in [(), *[g for g in seen if b"\n" not in g and len(g) < 3][::400]]:  # with the part of unseen words
        assert math.isclose(sum(_chance(seen, context, w) for w in [*kinds, b"unseen word"]), 1, rel_tol=1e-9)
    assert score_texts(nothing, F.lit(True)).count() == 0


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_a_walk_with_unseen_words_follows_failure_arcs(order):
    draw = random.Random(order)
    texts = [b" ".join(draw.choices([b"a", b"b", b"c", b"d", b"e"], k=draw.randint(0, 30))) for _ in range(30)]
    texts += [b"", b"a b new a b c", b"new new", b"c new"]  # not learned from, as are the last ten of the others
    learned = 20
    seen = collections.Counter(tuple(w[i:i + n]) for w in map(tokens_of, texts[:learned]) for n in range(1, order + 1) for i in range(len(w) - n + 1))
    grams = grams_of(texts, order)
    different, number = np.unique(grams.keys, return_inverse=True)
    in_training = np.concatenate([np.repeat(np.arange(len(texts)) < learned, grams.sizes)[ends] for ends in grams.ends])
    totals = np.bincount(number, in_training, len(different)).astype(np.uint64)
    words = [g for g in seen if len(g) == 1]
    found = walked(automaton_of(grams, totals, sum(seen[w] for w in words), len(words)), grams.starts, grams.sizes)

    def chance(context, word):
        if context and not seen[context]:
            return chance(context[1:], word)
        lower = chance(context[1:], word) if context else (seen[word,] + 1) / (sum(seen[w] for w in words) + len(words) + 1)
        return (seen[*context, word] + PRIOR * lower) / (seen[context] + PRIOR) if context else lower

    for text, score in zip(texts, found, strict=True):
        own = tokens_of(text)
        expected = sum(math.log10(chance(tuple(own[max(0, k - order + 1):k]), w)) for k, w in enumerate(own))
        assert math.isclose(score, expected, rel_tol=1e-9)


def test_rare_word_pairs_count_in_a_large_corpus(spark):
    # Made-up texts: two words that stand together in three of 40,000 short texts only.
    rows = [(i, "rare pair" if i < 3 else f"common words {i % 50} come again and again here") for i in range(40_000)]
    docs = spark.createDataFrame([*rows, (50_000, "rare pair"), (50_001, "pair rare")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") < 50_000, block_bytes=400_000).where("doc_id >= 50000").collect()}
    assert found[50_000]["base_score"] == pytest.approx(found[50_001]["base_score"])
    assert found[50_000]["score"] > found[50_001]["score"] + 3
    assert {r["train_tokens"] for r in found.values()} == {sum(len(t.split()) + 1 for _, t in rows)}


def test_languages_of_held_out_texts(spark, nothing):
    draw = random.Random(2)
    letters = {"aa": "abcdeé", "bb": "klmnoß"}
    rows = [(i, " ".join("".join(draw.choices(letters[lang], k=4)) for _ in range(50)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    known = spark.createDataFrame(rows[:80], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([*rows[80:], (900, None, "aa"), (901, "12 !", "aa")], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(asked, known).collect()}
    assert found == {i: lang for i, _, lang in rows[80:]} | {900: "und", 901: "und"}
    assert {r["lang_pred"] for r in identify_languages(asked, nothing).collect()} == {"und"}


def test_digest_of_kept_bytes_is_stable(docs):
    row = remove_repeats(docs).where("doc_id = 3").select(F.sha2("kept", 256)).first()
    assert row[0] == hashlib.sha256(b"one").hexdigest()


def test_documents_come_back_without_their_repeats(spark, scratch):
    shared = "ab cd" * 100
    # The last byte of ñ is also that of α, so the repeat starts inside a character.
    rows = [(1, f"one {shared} é"), (2, f"ñ{shared}"), (3, f"α{shared}"), (4, "short"), (5, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: (r["text"], r["n_bytes"] - r["n_removed"]) for r in documents_without_repeats(spark, scratch).collect()}
    assert found == {1: ("one  é", 7), 2: ("\ufffd", 1), 3: ("\ufffd", 1), 4: ("short", 5), 5: ("", 0)}
