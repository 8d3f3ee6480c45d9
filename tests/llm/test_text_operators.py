"""Each text operator against a brute-force version, a round trip or held-out rows. All rows are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from depotline.llm import (
    jobs, language_id, passage_leaks, piece_codec, pseudonyms, quality_sampling, repeated_passages, simhash_links, site_lines, url_rules, vector_search,
)
from depotline.llm.lyndon_suffixes import suffix_order

ODD_TEXTS = [None, "", " ", "\n\n", "a", "x" * 30_000, "ab " * 9_000, "Ünï▁cödé  ­ 日本 😀\t\r\n", "same text", "same text"]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def documents(spark, texts, lang=None, source="s"):
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), "own") for i, t in enumerate(texts)], DOCUMENTS)


def words(seed: int, n: int) -> str:
    made = random.Random(seed)
    return " ".join("".join(made.choice("abcdefghij") for _ in range(made.randint(2, 8))) for _ in range(n))


@pytest.mark.parametrize("letters", [1, 2, 4, 50])
def test_suffix_order_is_lexicographic(letters):
    made = np.random.default_rng(letters)
    for size in [0, 1, 2, *made.integers(3, 60, 200)]:
        symbols = made.integers(0, letters, size)
        rows = symbols.tolist()
        assert suffix_order(symbols).tolist() == sorted(range(size), key=lambda i: rows[i:])


@pytest.mark.parametrize("most_contexts", [2, 2_000])
def test_repeated_strings_are_cut_like_brute_force(spark, most_contexts):
    shared, other = words(1, 70), words(2, 60)
    texts = [*ODD_TEXTS, f"{words(3, 20)} {shared} {words(4, 9)}", f"{shared}é{other}", other + shared, other[:199], shared + shared, other, other]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 200] for t in raw for i in range(len(t) - 199))
    expected = {}
    for i, t in enumerate(raw):
        gone = np.zeros(len(t) + 1, bool)
        for at in range(len(t) - 199):
            if seen[t[at : at + 200]] > 1:
                gone[at : at + 200] = True
        runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        expected[i] = bytes(np.frombuffer(t, np.uint8)[~gone[:-1]]), len(t), int(gone.sum()), runs
    found = repeated_passages.remove_repeats(documents(spark, texts), most_contexts=most_contexts)
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in found.collect()} == expected


def test_language_of_held_out_texts(spark):
    parts = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ung", "eit", "ver"], "zz": ["eau", "oux", "ment", "tre"]}
    made = random.Random(1)
    rows = [(i, " ".join("".join(made.choices(parts[lang], k=3)) for _ in range(12)), lang) for i, lang in enumerate(list(parts) * 40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(df.where("doc_id < 60"))
    found = df.where("doc_id >= 60").select("lang", language_id.identify(F.col("text"), model).alias("p")).collect()
    assert all(r["lang"] == r["p"]["lang"] and 0 <= r["p"]["score"] <= 1 for r in found)
    odd = documents(spark, ODD_TEXTS + ["1234 ..."])
    marks = [r["p"]["lang"] for r in odd.orderBy("doc_id").select("doc_id", language_id.identify(F.col("text"), model).alias("p")).collect()]
    assert [m == "und" for m in marks] == [not re.search(r"[^\W\d_]", t or "") for t in ODD_TEXTS + ["1234 ..."]]
    assert language_id.fit(odd) is None and language_id.fit(odd.limit(0)) is None
    assert {r["p"]["lang"] for r in odd.select(language_id.identify(F.col("text"), None).alias("p")).collect()} == {"und"}


def test_codewords_differ():
    for languages in (1, 2, 4, 5, 6, 40):
        code = language_id.codewords(languages)
        assert len({tuple(row) for row in code}) == languages


def test_best_products_equal_full_scan(spark):
    made = np.random.default_rng(2)
    rows = [(i, [float(x) for x in made.normal(0, 0.2, 6).astype(np.float32)]) for i in range(150)]
    rows += [(150, rows[0][1]), (151, None), (152, [1.0, None]), (153, [float("nan")] * 6), (154, [float("inf")] * 6), (0, rows[1][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.top_products(df, F.col("vec_id") % 50 == 0, segment_rows=40, query_rows=2)
    good = [(i, np.floor(np.array(v, np.float32).astype(float) * 256)) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    expected = set()
    for query, vector in [g for g in good if g[0] % 50 == 0 and g[0] != 0]:
        best = sorted((-int(vector @ other), i) for i, other in good if i != query)[:5]
        expected |= {(query, n + 1, i, -score) for n, (score, i) in enumerate(best)}
    assert {tuple(r) for r in found.where("query_id != 0").collect()} == expected
    assert vector_search.top_products(df.limit(0), F.lit(True)).count() == 0


def test_copied_queries_are_not_broadcast(spark):
    df = spark.range(400).select(F.col("id").alias("vec_id"), F.array(F.rand(1), F.rand(2)).cast("array<float>").alias("embedding"))
    found = vector_search.top_products(df, F.col("vec_id") % 50 == 0, segment_rows=40)
    assert len(found.collect()) == 8 * 5
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_pieces_equal_the_library(spark):
    model = piece_codec.load_model(spark)
    library = sentencepiece.SentencePieceProcessor(model_proto=model.value)
    texts = ODD_TEXTS + [words(5, 300), "<s> a  b▁ c</s>", " lead", "trail ", "\x00\x01", "ẞß ſ é"]
    df = documents(spark, texts).select("doc_id", piece_codec.encode(F.col("text"), model).alias("ids"))
    for r in df.withColumn("decoded", piece_codec.decode(F.col("ids"), model)).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_eos=True)
        assert (r["ids"], r["decoded"]) == (ids, library.decode(ids))


def test_long_and_short_agendas_agree():
    with open(piece_codec.os.path.join(piece_codec.os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = piece_codec.PieceCodec(file.read())
    chunks = [" " + w for w in words(6, 400).split()] + ["     ", " 😀é"]
    assert codec.encode_chunks(chunks) == codec.encode_chunks(chunks, short=0)


def test_a_wrong_agenda_is_an_error(monkeypatch):
    with open(piece_codec.os.path.join(piece_codec.os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = piece_codec.PieceCodec(file.read())
    monkeypatch.setattr(codec, "encode_chunks", lambda chunks: [[5]] * len(chunks))
    with pytest.raises(ValueError, match="differ"):
        codec.encode(["some words"])


@pytest.mark.parametrize("length", [60, 63, 64, 71, 200])
def test_suffix_order_decides_strings_around_one_anchor(length):
    for seed in range(12):
        made = random.Random(seed)
        line, contexts, places = bytes(made.choice(b"ab") for _ in range(2 * length)), [], []
        for _ in range(30):  # stretches around the middle of one line, some with a changed byte near an end
            more = made.randint(0, length - 40)
            place = made.randint(more, length - 40)
            context = bytearray(line[length - place : 2 * length - place + more])
            if made.random() < 0.7:
                context[made.choice([1, -1]) * made.randint(1, 12)] = made.choice(b"abc")
            contexts.append(bytes(context))
            places.append(place)
        strings = [[(c[i : i + length], p - i) for i in range(len(c) - length + 1)] for c, p in zip(contexts, places)]
        times = Counter(s for own in strings for s in own)
        found = repeated_passages.repeated_strings(contexts, np.array(places), length)
        for own, runs in zip(strings, found):
            assert [i for low, high in runs for i in range(low, high + 1)] == [i for i, s in enumerate(own) if times[s] > 1]


def test_pseudonyms_keep_format_and_can_be_undone(spark):
    # Invented values.
    text = "card 4111 1111 1111 1111, not 4111111111111112; jo.doe7@mail.example.org, +1 (212) 555-0199; 10.0.0.7 2024-02-29 2024-02-30 key = \"a81bc81bdeadbeef00\""
    df = documents(spark, [*ODD_TEXTS, text, text.replace("1111 1111 1111", "111111111111")])
    hidden = df.select("doc_id", pseudonyms.pseudonymize(F.col("text"), b"k").alias("p")).select("doc_id", "p.*").withColumnRenamed("text", "new")
    rows = {r["doc_id"]: r for r in hidden.collect()}
    new = rows[len(ODD_TEXTS)]
    assert new["values"] == 6 and "4111111111111112" in new["new"] and "2024-02-30" in new["new"]
    for gone in ("4111 1111 1111 1111", "jo.doe7@", "555-0199", "10.0.0.7", "2024-02-29", "a81bc81bdeadbeef00"):
        assert gone not in new["new"]
    digits = [re.sub(r"\D", "", rows[len(ODD_TEXTS) + i]["new"].split(",")[0]) for i in (0, 1)]
    assert digits[0] == digits[1] and pseudonyms.luhn_digit(digits[0][:-1]) == digits[0][-1]
    back = hidden.select("doc_id", pseudonyms.pseudonymize(F.col("new"), b"k", undo=True)["text"].alias("text"))
    assert {tuple(r) for r in back.collect()} == {tuple(r) for r in df.select("doc_id", "text").collect()}


def test_neighbouring_numbers_hide_no_value():
    # Invented values.
    text = "+1 212 555 0199 12.137.223.204 and 4111 1111 1111 1111 12 times, 17 4111111111111111 2024-02-29, 3782 822463 10005 7"
    new, values = pseudonyms.replace_values(text, b"k")
    assert values == 6 and " 12 times, 17 " in new and new.endswith(" 7")
    assert not any(part in new for part in ("555 0199", "137.223", "4111 1111", "41111111", "2024-02-29", "822463"))
    assert pseudonyms.replace_values(new, b"k", undo=True) == (text, values)


@pytest.mark.parametrize("key", [b"k", b"another", b"third key"])
def test_pseudonyms_of_many_written_forms(key):
    # Invented values.
    hidden = {
        "api_key=abcd1234abcd1234abcd": "api_key=", "Token: q8Zt55Lm02": "Token: ", "password = 'hunter2hunter'": "password = '",
        "GB82 WEST 1234 5698 7654 32": "GB", "DE89370400440532013000": "DE", "12/03/1984": "", "25.12.1999": "", "12/25/1999": "", "1999/12/25": "",
        "+44 20 7946 0018": "+44 ", "+353 1 555 0199": "+353 ", "212-555-0199": "",
    }
    for value, kept in hidden.items():
        new, values = pseudonyms.replace_values(f"see {value}, then", key)
        assert values == 1 and value not in new and new.startswith(f"see {kept}") and new.endswith(", then"), new
        assert [c.isalnum() for c in new] == [c.isalnum() for c in f"see {value}, then"]
        assert pseudonyms.replace_values(new, key, undo=True) == (f"see {value}, then", 1)
    for plain in ("password: required", "token: none", "GB83 WEST 1234 5698 7654 32", "31/02/1999", "version 1.12.2004.7", "tokens = 5"):
        assert pseudonyms.replace_values(plain, key) == (plain, 0)


def test_one_value_has_one_pseudonym_in_all_its_forms():
    # Invented values.
    for forms in (
        ["+1 212 555 0199", "212-555-0199", "(212) 555-0199", "+1 (212) 555-0199"],
        ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00"],
        ["token = \"a81bc81bdeadbeef00\"", "token: a81bc81bdeadbeef00"],
    ):
        new = [re.sub(r"\W|token", "", pseudonyms.replace_values(form, b"k")[0])[-10:] for form in forms]
        assert len(set(new)) == 1, new


def test_pseudonym_job_without_a_key_cannot_be_repeated(spark, tmp_path):
    text = "call 212-555-0199 or 212-555-0199"  # an invented number
    documents(spark, [text, "", None]).write.parquet(f"{tmp_path}/documents.parquet")
    first, second = ({r["doc_id"]: r["text"] for r in jobs.pseudonymized_documents(spark, str(tmp_path)).collect()} for _ in range(2))
    assert first[0] != second[0]
    assert first[0].split()[1] == first[0].split()[3] and (first[1], first[2]) == ("", None)


@pytest.mark.parametrize("size", [1, 2, 10, 257])
def test_permutation_meets_every_value_once(size):
    moved = [pseudonyms.permute(i, size, b"key", "t") for i in range(size)]
    assert sorted(moved) == list(range(size))
    assert [pseudonyms.permute(i, size, b"key", "t", undo=True) for i in moved] == list(range(size))


def test_url_rules_equal_direct_matching(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("allow", "a.example.org", "/es/x"), ("block", "com", "/de"), ("allow", "com", "/de/ok"), ("block", "com", "/de/ok")]
    urls = [None, "", "no scheme", "http://", "HTTP://A.Example.ORG/es/xy?q#f", "x://example.org/es/", "x://example.orgs/es/", "x://com/de/ok", "x://b.com/de/no", "x://b.com?/de", "x://org", "x://org/", "x://org/", "a://b://org/", "x://.org//", "x://a..com/de", "x://org,example/es/x", "x://org example/es/x", "x://example#org/es/x"]
    df = spark.createDataFrame([(i, u, "r", "h", "p") for i, u in enumerate(urls)], "page_id long, url string, rule string, _host string, _path string")
    found = url_rules.judge_urls(df, spark.createDataFrame(rules, "verdict string, host string, path string"))
    assert found.count() == found.where("_host = 'h' and _path = 'p'").count() == len(urls)
    for r in found.collect():
        host, path = re.match(r"([^/?#]*)([^?#]*)", (urls[r["page_id"]] or "").partition("://")[2]).groups()
        host = host.lower()
        fits = [(len(h + p), len(h), v, h + p) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, _, verdict, rule = max(fits, default=(0, 0, "allow", None))
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, verdict)


def test_boilerplate_goes_and_copies_stay(spark):
    pages = [f"menu\n{words(i, 30)}\nfoot" for i in range(40)] + [words(99, 40) + "\nmore\nmenu"] * 30
    df = documents(spark, pages + ODD_TEXTS)
    texts = {r["doc_id"]: r["text"] for r in site_lines.drop_boilerplate(df).collect()}
    assert all(texts[i] == words(i, 30) for i in range(40))
    assert texts[40] == words(99, 40) + "\nmore"
    assert [texts[70 + i] for i in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert site_lines.drop_boilerplate(df.limit(0)).count() == 0


def test_boilerplate_goes_from_short_pages_and_near_copies(spark):
    menu = "home news shop contact imprint and the terms of use of this site"
    own = [words(i, 30) for i in range(60)] + ["short page", ""]
    lines = [words(200 + i, 12) for i in range(5)]
    for i in range(25):
        changed = lines[i % 5].split()
        changed[i % 12] = f"changed{i}"
        own.append("\n".join([*lines[: i % 5], " ".join(changed), *lines[i % 5 + 1 :]]))
    df = documents(spark, [f"{menu}\n{text}" for text in own] + [menu])
    found = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in site_lines.drop_boilerplate(df).collect()}
    assert found == {i: (text, 1) for i, text in enumerate([*own, ""])}


def test_boilerplate_goes_from_small_sites(spark):
    df = documents(spark, [f"{words(i, 30)}\nfoot" for i in range(2)])
    assert {r["text"] for r in site_lines.drop_boilerplate(df).collect()} == {words(0, 30), words(1, 30)}


def test_long_menus_around_few_own_words_go(spark):
    menu = [words(300 + i, 12) for i in range(10)]
    copied = [words(400 + i, 12) for i in range(6)]
    own = [words(i, 10) for i in range(60)] + ["", *("\n".join([*copied[:5], f"printed at {i} o'clock"]) for i in range(20))]
    df = documents(spark, ["\n".join([*menu[:5], text, *menu[5:]]) for text in own])
    df = df.selectExpr("*", "'a' as _host", "'b' as keys", "5 as lines_removed", "'c' as row")
    found = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in site_lines.drop_boilerplate(df).collect()}
    assert found == {i: (text, 10) for i, text in enumerate(own)}
    plain = site_lines.drop_boilerplate(df, removed=None)
    assert plain.columns == df.columns
    assert {(r["_host"], r["keys"], r["lines_removed"], r["row"]) for r in plain.collect()} == {("a", "b", 5, "c")}


def test_simhash_groups_equal_all_comparisons(spark):
    base = words(7, 200).split()
    texts = [*ODD_TEXTS, *(" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 200, 9)), *(words(i, 50) for i in range(20))]

    def slow(text):
        parts = [w for w in re.split("[\x20\x09-\x0d]+", (text or "").translate({i: i + 32 for i in range(65, 91)})) if w]
        shingles = [" ".join(parts[i : i + 3]) for i in range(max(len(parts) - 2, 1))] if parts else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [slow(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    found = simhash_links.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in found} == {i: (prints[i], group[i]) for i in range(len(texts))}


def test_values_within_two_bits_share_an_anchor():
    made = random.Random(3)
    for _ in range(300):
        value = made.getrandbits(64)
        near = value ^ (1 << made.randrange(64)) ^ (made.random() < 0.7) * (1 << made.randrange(64))
        at, found = simhash_links.anchors(np.array([value, near], np.uint64))
        assert set(found[at == 0]) & set(found[at == 1])


def test_edited_passages_are_found(spark):
    passages = [words(100 + i, 30) for i in range(12)] + [None, "", "tiny", "short one here"]
    made = random.Random(4)

    def edited(text):
        out = list(text.upper())
        for at in made.sample(range(len(out)), len(out) // 14):
            out[at] = made.choice(["", "Q", out[at] + "Q"])
        return "".join(out)

    texts = [f"{words(i, 40)}\n {edited(passages[i])}  {words(50 + i, 300)}" for i in range(12)] + [words(200 + i, 200) for i in range(12)] + ODD_TEXTS
    benchmark = spark.createDataFrame([(i, p) for i, p in enumerate(passages)], "item_id long, text string")
    found = {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in passage_leaks.find_passages(documents(spark, texts), benchmark).collect()}
    assert found == {i: [str(i)] if i < 12 else [] for i in range(len(texts))}
    assert passage_leaks.find_passages(documents(spark, texts), benchmark.limit(0)).where("size(leaks) > 0").count() == 0


def test_a_copy_between_texts_that_hold_its_ends_is_found(spark):
    passage = words(500, 40)
    texts = [words(1, 20) + " " + passage[:8], passage, passage[-8:] + " " + words(3, 30)] * 20
    benchmark = spark.createDataFrame([(7, passage)], "item_id long, text string")
    found = passage_leaks.find_passages(documents(spark, texts).coalesce(1), benchmark).where("size(leaks) > 0")
    assert sorted(r["doc_id"] for r in found.collect()) == list(range(1, 60, 3))


def test_good_texts_are_drawn(spark):
    texts = [words(i, 60) for i in range(60)] + ["### $$ " + words(i, 5).replace(" ", "$ ") * 9 for i in range(60)] + ODD_TEXTS
    df = documents(spark, texts)
    drawn = quality_sampling.resample(df, df.where("doc_id < 40"), share=60 / len(texts))
    ids = [r["doc_id"] for r in drawn.collect()]
    assert len(ids) == 60 and sum(i < 60 for i in ids) > 50 and not any(60 <= i < 120 for i in ids)
    assert quality_sampling.resample(df.limit(0), df, 0.5).count() == 0


def test_a_rare_insult_outweighs_a_long_clean_text(spark):
    # Invented texts; "grobnik" stands for an insult.
    made, vocabulary = random.Random(8), words(1, 500).split()
    texts = [" ".join(made.choices(vocabulary, k=400)) for _ in range(120)]
    texts[80:] = [f"grobnik {t} grobnik {t[:40]} grobnik" for t in texts[80:]]
    df = documents(spark, texts).withColumn("good", F.col("doc_id") < 40)
    weights = quality_sampling.fit_weights(df, "text", "good")
    scores = [r[0] for r in df.orderBy("doc_id").select(quality_sampling.log_ratio(F.col("text"), weights)).collect()]
    assert max(scores[80:]) < min(scores[40:80])
