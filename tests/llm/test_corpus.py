"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from capflow.llm import exact_dedup, imatch, language, line_dedup, mixing, packing, pseudonyms, quality, simhash, warc

DOCS = "doc_id long, text string, source string, size string"  # size: an extra column that clashes


@pytest.fixture
def docs(spark):
    def make(texts, source="s"):
        return spark.createDataFrame([(i, t, source, "x") for i, t in enumerate(texts)], DOCS)

    return make


def words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


def test_pseudonyms_keep_format_and_links(docs):
    texts = [
        "card 4111 1111 1111 1111, again 4111-1111-1111-1111; not a card 4111111111111112",
        "call +1 (212) 555-0100 on 2024-02-29 from 10.1.2.3, not 300.1.2.3", "a.b@c.example", None, "", "plain words",
    ]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymize(docs(texts), "key").collect()}
    digits = lambda s: "".join(c for c in s if c.isdigit())
    first, second = rows[0].text[5:24], rows[0].text[32:51]
    assert digits(first) == digits(second) != "4111111111111111" and first[4] == " " and second[4] == "-"
    assert sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits(first))) % 10 == 0
    assert rows[0].text.endswith("4111111111111112") and rows[0].replaced == 2
    assert "555-0100" not in rows[1].text and "10.1.2.3" not in rows[1].text and "300.1.2.3" in rows[1].text and rows[1].replaced == 3
    assert "a.b@c" not in rows[2].text
    assert (rows[3].text, rows[4].text, rows[5].text) == (None, "", "plain words")


def test_cards_beside_other_digits_get_their_pseudonym(docs):
    card = "4111 1111 1111 1111"  # a made-up number for tests, like the dates and codes beside it
    texts = [card, f"{card} 12/27", f"{card} 123", f"{card} 7", f"12 {card}"]
    found = {r.doc_id: r.text for r in pseudonyms.pseudonymize(docs(texts), "key").collect()}
    assert found[0] != card and found == {i: t.replace(card, found[0]) for i, t in enumerate(texts)}


def test_phone_numbers_keep_their_link_however_they_are_written(docs):
    texts = ["+33 6 12 34 56 78", "+33612345678", "+49 30 1234567", "+49301234567", "555 123 4567", "555-123-4567"]  # made up
    found = {r.doc_id: r.text for r in pseudonyms.pseudonymize(docs(texts), "key").collect()}
    digits = ["".join(c for c in found[i] if c.isdigit()) for i in range(6)]
    assert all(found[i] != t for i, t in enumerate(texts)) and digits[::2] == digits[1::2]
    assert digits[0].startswith("33") and digits[2].startswith("49")


def test_digit_permutation_is_one_to_one(spark):
    for n in (2, 3):
        rows = spark.range(10**n).selectExpr(f"lpad(id, {n}, '0') d")
        assert rows.select(pseudonyms.permute_digits(rows["d"], "key", "test")).distinct().count() == 10**n


def test_exact_duplicates_equal_brute_force(docs):
    texts = ["a b", "ab", " a  b ", None, "", "\t", "c", "A b", "é", "x" * 300 + "1", "x" * 300 + "2", "x" * 300 + "1"]
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs(texts)).collect()}
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups["".join((t or "").split())].append((-len(t or ""), i))
    assert found == {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}


def test_exact_duplicates_with_repeated_ids_give_each_row_one_decision(docs):
    frame = docs(["same text", "sametext", "alone"]).union(docs(["other", "x"]).where("doc_id = 0")).union(docs(["alone too"]))
    rows = frame.union(docs(["alone too"]).selectExpr("cast(null as long)", "'sole'", "source", "size"))
    found = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.exact_duplicates(rows).collect()), key=str)
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    expected = [(0, 0, 2, True, "sametext"), (1, 0, 2, False, "sametext"), (2, 2, 1, True, "alone"), (0, 0, 1, True, "other"), (0, 0, 1, True, "alonetoo"), (None, None, 1, True, "sole")]
    assert found == sorted(((*e[:4], sha(e[4])) for e in expected), key=str)


def test_addresses_in_very_long_runs(docs):
    run = "x" * 1_000_000  # no address: takes linear time, or the test never ends
    texts = [run + " 7", f"{run} a.b@c.example", "(555) 123-4567a.b@c.example"]  # made up
    found = {r.doc_id: r.text for r in pseudonyms.pseudonymize(docs(texts), "key").collect()}
    assert found[0] == texts[0] and found[1].startswith(run + " u") and "c.example" not in found[1] + found[2]


def test_simhash_classes_equal_brute_force(docs):
    rng = random.Random(4)
    base = [words(rng, 80) for _ in range(6)]
    texts = [None, "", "One", "one", *(" ".join(b) for b in base)]
    texts += [" ".join(rng.choice(words(rng, 1)) if rng.random() < 0.01 else w for w in b) for b in base for _ in range(12)]
    found = {r.doc_id: r for r in simhash.near_duplicates(docs(texts)).collect()}

    def plain(text):
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    assert [found[i].component_id for i in range(len(texts))] == label
    assert len(set(label)) < len(texts) - 10


def test_lookup_keys_miss_no_pair_within_three_bits():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    b = a.copy()
    for _ in range(3):
        b ^= np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64)
    keys = lambda v, side: {(r, k) for rows, ks, asks in simhash.lookup_keys(v) if asks[0] == side for r, k in zip(rows.tolist(), ks.tolist())}
    assert {r for r, _ in keys(a, True) & keys(b, False)} == set(range(3000))


def test_archives_round_trip(spark):
    page = "<p>ü " + "x" * 1000
    rows = [(1, "http://a/ b", page), (2, None, page), (7, "http://c", page), (3, "http://d", "short"), (4, "http://e", "short"), (5, "http://f", None)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = {int(r.record_id.split(":")[-1]): r for r in warc.read_archives(index).collect()}
    for i, _, html in rows:
        data, r = (html or "").encode(), found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = i in (1, 2)
        assert r.record_type == ("revisit" if revisit else "response")
        assert r.refers_to == ("urn:page:7" if revisit else None) and r.payload == (None if revisit else data)
    assert warc.read_archives(index.where("url = 'http://d'")).count() == 1


def test_archives_store_every_payload_of_a_repeated_id(spark):
    copied, other = "a" * 1000, "b" * 1000
    pages = spark.createDataFrame([(1, "http://a", copied), (1, "http://b", other), (2, "http://c", copied)], "page_id long, url string, html string")
    found = warc.read_archives(warc.write_archives(pages)).collect()
    assert sorted(r.payload.decode() for r in found if r.payload) == [copied, other]


def test_repeated_lines_equal_brute_force(docs):
    rng = random.Random(9)
    lines = [words(rng, n) for n in (5, 6, 7, 8, 9, 16, 17, 40) for _ in range(3)]
    texts = []
    for _ in range(25):
        picked = []
        for line in rng.sample(lines, 4):
            line, at = list(line), rng.randrange(len(line))
            edit = rng.choice(("none", "replace", "delete", "insert", "two"))
            if edit in ("replace", "two"):
                line[at] = "new"
            if edit == "two":
                line[(at + 2) % len(line)] = "other"
            if edit == "delete":
                del line[at]
            if edit == "insert":
                line.insert(at, "more")
            picked.append(" ".join(line))
        texts.append("\n".join([*picked, "short line"]))
    found = {r.doc_id: r for r in line_dedup.deduplicate_lines(docs([*texts, None, ""])).collect()}

    def near(a, b):
        if abs(len(a) - len(b)) > 1:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        a, b = sorted((a, b), key=len)
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    seen = []
    for i, text in enumerate(texts):
        kept = []
        for line in text.split("\n"):
            w = line.split()
            if not any(w == s or min(len(w), len(s)) >= 5 and near(w, s) for s in seen):
                kept.append(line)
            if len(w) >= 5 or len("".join(w)) >= 10:
                seen.append(w)
        assert found[i].text == "\n".join(kept)
    assert (found[25].text, found[26].text, found[25]["size"]) == (None, "", "x")


def test_documents_of_very_many_lines(docs):
    lines = [f"line {i} of a long made up table" for i in range(20_000)]
    found = {r.doc_id: r for r in line_dedup.deduplicate_lines(docs(["\n".join(lines), "\n".join(["head", *lines])])).collect()}
    assert found[0].text == lines[0] and found[1].text == "head" and found[1].removed_lines == 20_000


def test_equal_lines_without_spaces_are_removed(docs):
    line = "今天的天气非常好我们去公园散步"
    found = line_dedup.deduplicate_lines(docs([f"{line}\n目录", f"{line}\n目录", line + "吧"])).collect()
    assert {r.doc_id: r.text for r in found} == {0: f"{line}\n目录", 1: "目录", 2: line + "吧"}


def test_lines_with_the_same_word_pairs_hide_no_match(docs):
    texts = ["the cat and the dog and the end now", "the dog and the cat and the end now", "the dog and the cat and the end then"]
    assert {r.doc_id: r.removed_lines for r in line_dedup.deduplicate_lines(docs(texts)).collect()} == {0: 0, 1: 0, 2: 1}


def test_repeated_rows_count_as_one_document(docs):
    line = "one two three four five six"
    found = line_dedup.deduplicate_lines(docs([line]).union(docs(["other", line]).where("doc_id = 1")).union(docs(["other", line]).where("doc_id = 1")))
    assert sorted((r.doc_id, r.text, r.removed_lines) for r in found.collect()) == [(0, line, 0), (1, "", 1), (1, "", 1)]


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(words(rng, rng.randint(0, 30))), rng.choice(["a", "a", "a", "b", "c", None]), "x") for i in range(3000)]
    frame = spark.createDataFrame(rows, DOCS)
    found = mixing.mix_sources(frame).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert r["size"] == len(rows[r.doc_id][1].split()) and r.taken in (0, r["size"], 2 * r["size"])
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
    weights, left, expected = dict(zip(["a", "b", "c", None], [5, 2, 1, 5])), 1.5 * sum(sizes.values()), {}
    while True:
        level = left / sum(w for s, w in weights.items() if s not in expected)
        full = [s for s, w in weights.items() if s not in expected and w * level > 2 * sizes[s]]
        if not full:
            break
        for s in full:
            expected[s] = 2 * sizes[s]
            left -= expected[s]
    expected |= {s: w * level for s, w in weights.items() if s not in expected}
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - targets[s]) <= 30 for s in sizes)
    copies = mixing.mixed_documents(frame)
    assert copies.columns == frame.columns and copies.count() >= sum(r.taken // max(1, r["size"]) for r in found if r["size"])


def test_every_script_has_its_share_of_the_mix(docs):
    texts = ["今天的天气非常好，我们去公园散步。", "The weather is fine, so we walk in the park.", "12 | 13 | 14 | 15 %", None, " "]
    frame = docs(texts)
    weights = [r[0] for r in frame.select(mixing.reading_quality(frame["text"]), "doc_id").orderBy("doc_id").collect()]
    assert min(weights[:2]) > 0.75 and weights[2:] == [0.05] * 3


def test_packing_is_gapless_and_tight(docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    texts = [None, "", "  two  spaces\n\n x", "é ß <|endoftext|>", *(" ".join(words(rng, rng.randint(1, 900))) for _ in range(150))]
    pieces, places = defaultdict(dict), defaultdict(list)
    for r in packing.pack_documents(docs(texts)).collect():
        pieces[r.doc_id][r.piece] = r
        places[r.sequence_id].append((r.offset, r.length))
    total = 0
    for i, text in enumerate(texts):
        ids, start = [*plain.encode(text or "", add_special_tokens=False).ids, 0], 0
        for _, r in sorted(pieces[i].items()):
            part = np.array(ids[start : start + r.length], "<u4").tobytes()
            assert (r.start, r.ids_crc32) == (start, zlib.crc32(part)) and (r.piece == 0 or r.length == 2048)
            start += r.length
        assert start == len(ids)
        total += start
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(places) <= 1.1 * total / 2048 + 1


def test_very_long_runs_get_the_ids_of_the_vocabulary():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    blanks = " " * 1_000_000
    for text in ("a" * 1_000_000, blanks, f"one{blanks}two \n", f"one{blanks}<|endoftext|>{blanks}\n.", f"x\x1c{blanks}\x1cy"):
        assert packing.token_ids(text, os.path.join(folder, "byte_bpe_50k.tiktoken")).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_open_sequences_are_bounded():
    bins = packing.OpenSequences(10, most_open=2)
    assert [bins.place(n) for n in (6, 7, 8, 4, 3)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]
    assert bins.open <= 2


def test_fingerprints_follow_the_text(spark, docs):
    rng = random.Random(6)
    pool = words(rng, 400)
    texts = [" ".join(rng.choices(pool, k=120)) for _ in range(60)]
    texts += [texts[0], " ".join(texts[1].split()[:-6]), None, ""]
    frame = docs(texts)
    codes = {r.id: r.codes for r in imatch.fingerprints(frame.withColumnRenamed("doc_id", "id"), imatch.build_lexicon(frame, 0.01, 0.5)).collect()}
    assert len(codes) == len(texts) and codes[60] == codes[0] and codes[62] == codes[63] != codes[0]
    pairs = spark.createDataFrame([(codes[1], codes[61]), (codes[1], codes[2]), (codes[0], codes[60]), (codes[62], codes[63])], "a array<int>, b array<int>")
    near, far, same, empty = [r[0] for r in pairs.select(imatch.likeness(pairs["a"], pairs["b"])).collect()]
    assert same == empty == 1 and near > far + 0.3


def test_fingerprints_feel_an_edit_to_any_term(docs):
    pool = [f"term{i}" for i in range(300)]
    frame = docs([*pool, *pool])
    lexicon = imatch.build_lexicon(frame, 0.001, 0.5)
    rows = imatch.fingerprints(frame.union(frame.where("doc_id = 7")).withColumnRenamed("doc_id", "id"), lexicon).collect()
    codes = {r.id: tuple(r.codes[:-1]) for r in rows}
    assert len(rows) == 600 and all(any(c is not None for c in held) for held in codes.values())
    assert len(set(codes.values())) == 300 and all(codes[i] == codes[i + 300] for i in range(300))


def test_languages_and_quality_on_held_out_texts(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(words(rng, 60, "abcdeé" if i % 2 else "klmnoß")), "xx" if i % 2 else "yy") for i in range(160)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(labelled.where("doc_id < 100"), landmarks=16)
    names, scores = model.predict([t for _, t, _ in rows[100:]] + [None, "", "12 34"])
    assert names == [lang for _, _, lang in rows[100:]] + ["und"] * 3 and 0 <= min(scores) <= max(scores) <= 1
    direct = language.normalized(np.stack([language.presence("abc abd"), language.presence("abc")]))
    assert (direct @ direct.T).diagonal() == pytest.approx([1, 1])
    junk = spark.createDataFrame([(i, t if i % 3 else " ".join([t.split()[0] + "%%%"] * 60), int(i % 3 > 0)) for i, t, _ in rows], "doc_id long, text string, quality int")
    judge = quality.fit_quality(junk.select("doc_id", "text"), junk.select("doc_id", "quality").where("doc_id < 110"))
    assert all((judge.score(r.text) >= 0.3) == r.quality for r in junk.where("doc_id >= 110").collect())
    assert 0 <= judge.score(None) == judge.score("") <= 1
    nothing = language.fit_languages(labelled.limit(0))
    assert nothing.predict(["text"])[0] == ["und"]


def test_chunks_cover_the_whole_text():
    data = "".join(chr(97 + i % 23) for i in range(2000))
    rows = quality.chunks(data)
    assert rows[-1].tobytes() == data[-quality.CHUNK :].encode() and len(rows) == 5


def test_empty_tables(spark, docs):
    none = docs([])
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    frames = [
        pseudonyms.pseudonymize(none, "k"), exact_dedup.exact_duplicates(none), simhash.near_duplicates(none), line_dedup.deduplicate_lines(none),
        mixing.mix_sources(none), packing.pack_documents(none), warc.read_archives(warc.write_archives(pages)),
    ]
    assert [f.count() for f in frames] == [0] * len(frames)
