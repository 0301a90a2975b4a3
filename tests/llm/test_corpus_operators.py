"""Corpus operators on small tables against plain Python versions and worked cases."""

import os
import re
from pathlib import Path

import numpy as np
import pytest

from tillwise.llm import (attention_lm, decontamination, extraction, language, line_templates,
                          packing, secrets, shingle_join, vectors, warc)

DOCS = "doc_id long, text string, token string"
WORDS = "sun moon tide wind rain snow leaf root bark seed dune reef cove peak glen mist".split()


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS) + str(rng.integers(50)) for _ in range(n))


def test_similar_documents_form_groups(spark):
    base = prose(1, 60)
    near = base.rsplit(" ", 1)[0] + " other"
    rows = [(5, base, "x"), (3, near, "x"), (9, base.upper(), None), (4, prose(2, 60), "x"),
            (6, None, "x"), (7, "", "x"), (8, "Two words", "x"), (2, "two WORDS", "x")]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
           shingle_join.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {5: (56, 3), 3: (56, 3), 9: (56, 3), 4: (56, 4), 6: (0, 6), 7: (0, 7),
                   8: (1, 2), 2: (1, 2)}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    assert shingle_join.near_duplicates(docs).count() == 0
    assert line_templates.drop_templates(docs).count() == 0
    rows = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_vectors(rows).count() == 0


def test_secrets_are_found_once_per_content(spark, scratch):
    # made-up credentials for the test
    texts = ["é password = 'abc123def' end", "token: short", "x AKIA" + "Q7" * 8 + " y",
             "0123456789abcdef01234567", None]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts + texts[:1])], DOCS)
    ledger = os.path.join(scratch, "ledger")
    secrets.update_ledger(docs, ledger)
    first = spark.read.parquet(ledger).count()
    secrets.update_ledger(docs, ledger)
    assert spark.read.parquet(ledger).count() == first == 5 * len(secrets.RULES)
    found = secrets.findings(docs, ledger).select("doc_id", secrets.span_text(
        secrets.F.col("secrets")).alias("s")).collect()
    assert {r["doc_id"]: r["s"] for r in found} == {
        0: "assign:2:23", 1: "", 2: "access:2:22", 3: "hex:0:24", 4: "", 5: "assign:2:23"}


def test_archives_give_back_every_capture(spark, scratch):
    pages = [(3, "http://a/x y", "<p>é\r\n\r\nWARC/1.1</p>"), (1, None, "<p>é\r\n\r\nWARC/1.1</p>"),
             (2, "http://b", None), (4, "http://b/4", "z"), (4, "http://b/4", "z")]
    folder = os.path.join(scratch, "archives")
    warc.write_captures(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    captures = warc.assemble_captures(warc.read_records(spark, folder))
    got = sorted((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"])
                 for r in warc.resolve_revisits(captures).collect())
    size = len(pages[0][2].encode())
    assert got == [(1, size, "response", None), (2, 0, "response", None),
                   (3, size, "revisit", 1), (4, 1, "response", None), (4, 1, "response", None)]


def test_benchmark_words_are_mapped_to_the_original():
    item = " ".join(WORDS)
    automaton = decontamination.build_automaton(
        decontamination.item_windows([("7", item), ("8", None), ("9", "Solo!")], 13))
    text = "Start, " + item.upper().replace(" ", " -- ") + " (solo) end"
    n, items, hits = decontamination.scan_text(automaton, text)
    assert (n, items) == (len(WORDS) + 3, ["7", "9"])
    assert text[hits[0]["start"]:hits[0]["end"]].startswith("SUN -- MOON")
    assert decontamination.scan_text(automaton, None) == (0, [], [])


def test_packing_places_every_token_once(spark):
    lengths = np.random.default_rng(3).integers(1, 65, 500).tolist() + [64] * 300
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    rows = packing.pack_pieces(pieces, ["doc_id"], size=64).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(800))
    packs = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert packs.get(r["sequence_id"], 0) == r["offset"]
        packs[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(packs.values()) <= 64 and sum(lengths) / (64 * len(packs)) > 0.97


def test_ids_equal_those_of_the_tokenizer():
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    encoder = packing.TextEncoder(vocabulary)
    for text in ["", "a  b \n c\t\td  ", "don't 12ab", "é\xa0 日本 語", "x <|endoftext|> y", prose(4, 99)]:
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want


def test_language_is_learned_and_unknown_without_letters(spark):
    # made-up languages for the test
    rng = np.random.default_rng(1)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ent", "ugh"]}
    rows = [(i, " ".join("".join(rng.choice(syllables[k], 3)) for _ in range(30)), k)
            for i in range(120) for k in ("aa", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    predict = language.language_of(spark, language.fit_language_model(docs))
    found = docs.select("lang", predict("text").alias("p")).collect()
    assert np.mean([r["lang"] == r["p"]["lang"] for r in found]) > 0.97
    none = spark.createDataFrame([(None,), ("12 !",), ("",)], "text string")
    assert {r[0]["lang"] for r in none.select(predict("text")).collect()} == {"und"}


def test_vectors_link_like_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    points = np.concatenate([base, base[:40] + rng.normal(size=(40, 16)) * 0.12, base[:5]])
    rows = [(i, p.tolist(), int(i % 2) if i < 100 else 0) for i, p in enumerate(points)]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [1.0] * 16, None)]
    got = {r["vec_id"]: r["n_links"] for r in vectors.near_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    label = np.array([r[2] for r in rows[:105]])
    links = ((unit @ unit.T >= 0.98) & (label[:, None] == label)).sum(axis=1) - 1
    assert got == dict(enumerate(links)) | dict.fromkeys((900, 901, 902, 903), 0)


def test_page_text_leaves_out_boilerplate():
    page = ("<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><article>"
            "<h1>A&amp;B</h1><p>Some <b>bo</b>ld\n text.<div class='comments'><p>First!</p></div>"
            "</article><script>if (a < b) '</p>'</script><footer>(c)</footer></body></html>")
    assert extraction.extract_text(page) == "A&B Some bold text."
    assert extraction.extract_text(None) == extraction.extract_text("<p>") == ""


def test_recurring_lines_go_and_copies_stay(spark):
    licence = "Released under licence 12 by the owner."
    rows = [(i, prose(i, 12) + "\n" + licence.replace("12", str(i)) + "\n" + prose(i + 500, 9), "")
            for i in range(20)] + [(100 + i, prose(99, 12) + "\n" + prose(98, 9), "") for i in range(20)]
    got = line_templates.drop_templates(spark.createDataFrame(rows, DOCS), dropped="n").collect()
    assert all(r["n"] == (r["doc_id"] < 100) and "licence" not in r["text"] for r in got)


def test_fixed_headers_and_footers_of_one_source_go(spark):
    fixed = [prose(900 + i, 10) for i in range(24)]
    rows = [(i, "\n".join(fixed[:12] + [prose(i, 400)] + fixed[12:]), "") for i in range(40)]
    got = line_templates.drop_templates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {i: prose(i, 400) for i in range(40)}


@pytest.mark.parametrize("own", [20, 40, 200, 2000])
def test_shared_lines_go_whatever_part_of_the_text_they_are(spark, own):
    fixed = [prose(900 + i, 10) for i in range(24)]
    rows = [(i, "\n".join(fixed[:12] + [prose(i, own)] + fixed[12:]), "") for i in range(40)]
    got = line_templates.drop_templates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {i: prose(i, own) for i in range(40)}


def test_edited_copies_keep_their_lines(spark):
    # copies made up for the test, each with every thirtieth word replaced
    words = prose(42, 600).split()
    texts = []
    for i in range(60):
        own = [f"edit{i}" if j % 30 == i % 30 else w for j, w in enumerate(words)]
        texts.append("\n".join(" ".join(own[j:j + 25]) for j in range(0, 600, 25)))
    got = line_templates.drop_templates(spark.createDataFrame(
        [(i, t, "") for i, t in enumerate(texts)], DOCS)).collect()
    assert {r["doc_id"]: r["text"] for r in got} == dict(enumerate(texts))


def test_copies_do_not_shield_a_shared_line(spark):
    # edited copies made up for the test
    shared, body = prose(777, 12), [prose(500 + i, 25) for i in range(6)]
    copies = ["\n".join([*body[:3], shared, *body[3:]]).replace(body[i % 6].split()[9], f"edit{i}")
              for i in range(150)]
    texts = [prose(i, 40) + "\n" + shared for i in range(20)] + copies
    got = line_templates.drop_templates(spark.createDataFrame(
        [(i, t, "") for i, t in enumerate(texts)], DOCS)).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {
        i: "\n".join(x for x in t.split("\n") if x != shared) for i, t in enumerate(texts)}


def test_model_probabilities_add_up_and_context_is_causal():
    model = attention_lm.AttentionModel(np.arange(200.0))
    logits, _ = model.forward(np.arange(attention_lm.WINDOW)[None])
    total = [np.exp(logits[0, 3, model.group] + model.within).sum()]
    assert total == pytest.approx([1], abs=1e-4)
    flow = np.random.default_rng(0).integers(0, 199, 90)
    changed = np.append(flow[:60], (flow[60:] + 1) % 199)
    assert np.allclose(model.score(flow)[:60], model.score(changed)[:60], atol=1e-5)
    assert len(model.score(flow)) == 90


def test_text_score_does_not_depend_on_the_text_before():
    model = attention_lm.AttentionModel(np.arange(200.0))
    texts = [np.append(np.random.default_rng(i).integers(0, 199, n), 199)
             for i, n in enumerate((40, 3, 0, 70))]
    alone = np.concatenate([model.score(t) for t in texts])
    assert np.allclose(model.score(np.concatenate(texts)), alone, atol=1e-5)


def test_model_learns_from_every_text(spark, monkeypatch):
    monkeypatch.setattr(attention_lm, "START_DOCS", 1)
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    encoder = packing.TextEncoder(vocabulary)
    texts = [prose(i, 20) for i in range(12)]
    ids = np.concatenate([np.frombuffer(encoder.encode(" " + t), "<u4") for t in texts])
    counts = np.bincount(ids, minlength=encoder.tokenizer.get_vocab_size()).astype(float)
    rows = spark.createDataFrame([(t, False, i % 3) for i, t in enumerate(texts)],
                                 "text string, held_out boolean, chunk long")
    model = attention_lm.trained_model(rows, spark.sparkContext.broadcast(vocabulary), counts)
    moved = (model.p["embed"] != attention_lm.AttentionModel(counts).p["embed"]).any(axis=1)
    assert moved[ids].all()


def test_word_hashes_agree_with_words():
    text = "Aa b\tAA  é\x0b b " + "x" * 300_000 + " b"
    words = re.findall(r"[^\x20\x09-\x0D]+", text.replace("A", "a"))
    hashes = shingle_join.word_hashes(text).tolist()
    assert len(hashes) == len(words)
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_words_are_encoded_together_as_they_are_alone(monkeypatch):
    encoder = packing.TextEncoder(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8"))
    # made-up words with marks, digits, other scripts, a rare blank and one of the added tokens
    words = prose(3, 200).split() + ["it's", "'s", "x--1,5é", "слово", "日本語", "--", "12a"] * 20
    odd = ["a\xa0b", "　", f"x{encoder.added[0]}y" if encoder.added else "y"]
    calls, even = [], encoder.even
    monkeypatch.setattr(encoder, "even", lambda text: (calls.append(text), even(text))[1])
    got = encoder.encode_words(words)
    assert len(calls) == 1
    got += encoder.encode_words(odd + words[:5]) + encoder.encode_words([])
    alone = [np.frombuffer(encoder.encode(" " + w), "<u4").tolist() for w in words + odd + words[:5]]
    assert [ids.tolist() for ids in got] == alone


def test_training_leaves_embeddings_of_other_ids():
    model = attention_lm.AttentionModel(np.arange(200.0))
    before = model.p["embed"].copy()
    model.train(np.append(np.arange(50).repeat(3), 199))
    moved = (model.p["embed"] != before).any(axis=1)
    assert moved[:50].all() and moved[199] and not moved[50:199].any()
