"""The corpus operators against brute force, round trips and planted cases. All texts and vectors are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from casetide.llm import chat, codes, decontaminate, embeddings, lines, packing, passages, quality, simhash, token_files, url_rules
from casetide.llm.encoding import WordEncoder
from casetide.llm.scratch import Scratch

DOCS = "doc_id long, text string, lang string, sequence_id string, n_removed string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def docs_table(spark, texts, ids=None):
    """Documents with extra columns whose names clash with results."""
    rows = [(i, t, "en", "x", "y") for i, t in zip(ids or range(len(texts)), texts, strict=True)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture()
def files(spark):
    return Scratch(spark, "tests")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    shared = words(rng, 60)
    made = [" ".join(words(rng, rng.randrange(1, 200))) for _ in range(30)]
    made += [" ".join(words(rng, 20) + shared[k:k + 40 + k] + words(rng, 20)) for k in range(8)]
    made += [made[0], made[0], None, "", " \n ", "a", " ".join(words(rng, 6000)), " ".join(["same"] * 120), "é é 　 <|endoftext|>  x"]
    return made


def test_word_encoder_equals_the_tokenizer():
    encoder, rng = WordEncoder(TOKENIZER, max_words=50), random.Random(2)
    odd = ["".join(rng.choice(" .,\n\t ab1!'s\x1c　é") for _ in range(rng.randrange(1, 14))) for _ in range(3000)]
    for text, ids in zip(odd, encoder.encode(odd, group_chars=100), strict=True):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_codes_give_back_all_values_and_single_ones():
    values = np.random.default_rng(1).integers(0, 2 ** np.random.default_rng(2).integers(1, 33, 5000), dtype=np.uint64).astype(np.uint32)
    levels = codes.encode(values)
    assert (codes.decode(levels) == values).all()
    assert all(codes.element(levels, k) == values[k] for k in range(0, 5000, 37))
    assert codes.encode(values[:0]) == [] and len(codes.decode([])) == 0


def test_token_files_round_trip(spark, files, texts):
    path = files.path("tokens")
    token_files.write_token_files(docs_table(spark, texts), path, TOKENIZER, end_id=2, segment_tokens=500)
    tokenizer, start = WordEncoder(TOKENIZER).tokenizer, 0
    got = {r.doc_id: r for r in token_files.read_documents(spark, path).collect()}
    for k, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[k].start, got[k].n_tokens, np.frombuffer(got[k].ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    wanted = spark.createDataFrame([(3, 0), (3, 5), (44, 900), (3, 10**6), (999, 0)], "doc_id long, place long")
    found = {(r.doc_id, r.place): r.token for r in token_files.tokens_at(spark, path, wanted).collect()}
    assert found == {(d, p): int(np.frombuffer(got[d].ids, "<u4")[p]) for d, p in [(3, 0), (3, 5), (44, 900)]}


def test_packed_pieces_fill_sequences_without_gaps(spark, texts):
    rows = packing.pack_documents(docs_table(spark, texts), TOKENIZER, end_id=0, capacity=256).collect()
    tokenizer, used, pieces = WordEncoder(TOKENIZER).tokenizer, {}, {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append(r)
    for places in used.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 256
    for k, text in enumerate(texts):
        own = sorted(pieces[k], key=lambda r: r.piece)
        assert all(r.length == 256 for r in own[1:])
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_repeated_passages_equal_brute_force(spark, files, texts):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[k:k + 35]) for w in split for k in range(len(w) - 34))
    got = {r.doc_id: r for r in passages.remove_repeated_passages(docs_table(spark, texts), files, shard_runs=50).collect()}
    for doc, w in enumerate(split):
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        assert (got[doc].n_words, got[doc].n_removed) == (len(w), len(gone))
        assert got[doc].text.encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)


def test_a_phrase_in_many_contexts_and_shared_ids(spark, files):
    phrase, rng = " ".join(f"all{k}" for k in range(30)), random.Random(5)
    made = [f"{' '.join(words(rng, 10, 10**9))} {phrase} {' '.join(words(rng, 10, 10**9))}" for _ in range(300)]
    made += [made[0], " ".join(made[1].split()[6:44]), None]
    docs = docs_table(spark, made, [None if k % 3 == 0 else k // 2 for k in range(len(made))])
    got = Counter((r.doc_id, r.n_words, r.n_removed) for r in passages.remove_repeated_passages(docs, files, shard_runs=50).collect())
    ids = [None if k % 3 == 0 else k // 2 for k in range(len(made))]
    assert got == Counter((i, len((t or "").split()), {0: 50, 300: 50, 1: 38, 301: 38}.get(k, 0)) for k, (i, t) in enumerate(zip(ids, made, strict=True)))


def test_passages_leave_no_used_tables_and_shuffle_only_texts_with_repeats(spark, files):
    rng = random.Random(6)
    made = [" ".join(words(rng, 50, 10**9)) for _ in range(400)]
    docs = docs_table(spark, [*made, made[0]])
    got = passages.remove_repeated_passages(docs, files)
    left = {name.split("-")[0] for name in os.listdir(files.root.removeprefix("file:"))}
    assert left == {"places"}
    assert sorted(r.doc_id for r in got.where("n_removed > 0").collect()) == [0, 400]
    whole = got._jdf.queryExecution().optimizedPlan().toString().split("Union")[1]
    assert whole.count("Join") == 1


def components(n, linked):
    group = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b) and group[a] != group[b]:
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    return group


def test_index_links_what_brute_force_links():
    rng = np.random.default_rng(4)
    values = rng.integers(0, 2**63, 40, dtype=np.uint64)
    near = [v ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 7), False))) for v in values for _ in range(10)]
    values = np.unique(np.concatenate([values, np.array(near, np.uint64)]))
    want = components(len(values), lambda a, b: (int(values[a]) ^ int(values[b])).bit_count() <= 4)
    got = simhash.link_within(values, 4).tolist()
    assert len(set(zip(want, got, strict=True))) == len(set(want)) == len(set(got))


def test_near_duplicates_equal_brute_force(spark, files, texts):
    rng, base = random.Random(3), words(random.Random(9), 300)
    near = [" ".join(w if rng.random() > 0.004 else "edit" for w in base) for _ in range(12)]
    every = texts + near
    prints = [simhash.fingerprint(t, 4) for t in every]
    want = components(len(every), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs_table(spark, every), 4, 4, files).collect()}
    assert [got[k].component_id for k in range(len(every))] == want
    assert [int(got[k].fingerprint, 16) for k in range(len(every))] == prints


def test_lines_keep_one_of_each_group(spark, files):
    line = "The quick brown fox jumps over the lazy dog while the band plays on and on through the long summer night"
    near = line + "s"
    rows = [f"{line}\nalone one here", f"other words entirely\n{near}\n\n{line}", line, None, "", "\n\n", f"x\n{line}\nx"]
    got = {r.doc_id: r for r in lines.dedupe_lines(docs_table(spark, rows), files).collect()}
    assert [got[k].text for k in range(7)] == [f"{line}\nalone one here", "other words entirely\n", "", None, "", "\n\n", "x"]
    assert [got[k].n_removed for k in range(7)] == [0, 2, 1, 0, 0, 0, 2]


def line_groups(made):
    """Each line's group, by comparing all pairs."""
    sets = [{t[k:k + 10] for k in range(max(1, len(t) - 9))} for t in made]
    return components(len(made), lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))


def test_short_lines_that_differ_at_the_end_are_compared(spark, files):
    rng = random.Random(12)
    made = [f"{' '.join(''.join(rng.choices('abcdefghij', k=6)) for _ in range(4))} 2023" for _ in range(100)]
    made += [t[:-1] + "4" for t in made]
    got = {r.doc_id: r.n_removed for r in lines.dedupe_lines(docs_table(spark, made), files).collect()}
    assert [got[k] for k in range(200)] == [0] * 100 + [1] * 100


def test_lines_of_one_template_equal_brute_force(spark, files):
    rng = random.Random(13)
    start = "This page was last changed by a member of the team on the day that is given here: "
    made = [start + "".join(rng.choices("abcdefghijklmnop", k=30)) for _ in range(300)]
    made += [t[:-n] + "".join(rng.choices("qrstuvw", k=n)) for t, n in zip(made, [*range(3, 13)] * 30, strict=True)]
    want = line_groups(made)
    got = {r.doc_id: r.n_removed for r in lines.dedupe_lines(docs_table(spark, made), files).collect()}
    assert 100 < len(set(want)) < 500
    assert [got[k] for k in range(600)] == [int(want[k] != k) for k in range(600)]


def test_leaks_are_found_exact_and_edited(spark, files):
    rng = random.Random(8)
    items = [words(rng, 40, 5000) for _ in range(5)]
    edited = [w for k, w in enumerate(items[1]) if k % 9 != 4]
    rows = [" ".join(words(rng, 100, 5000) + middle + words(rng, 100, 5000)) for middle in (items[0], edited, items[2][:8], [])]
    bench = spark.createDataFrame([*((k, " ".join(w)) for k, w in enumerate(items)), (7, None), (8, ""), (None, "a b c d")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs_table(spark, [*rows, None, ""]), bench, files).collect()}
    assert got == {(0, 0), (1, 1)}


def test_an_edited_copy_is_found_beside_exact_ones(spark, files):
    item = [f"word{k}" for k in range(15)]
    edited = ["other" if k in (5, 10) else w for k, w in enumerate(item)]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    table = docs_table(spark, [" ".join(["before", *w, "after"]) for w in (item, edited, item)])
    got = {r.doc_id: round(r.score, 3) for r in decontaminate.find_leaks(table, bench, files).collect()}
    assert got == {0: 1.0, 1: 0.8, 2: 1.0}


def test_conversations_round_trip(spark):
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "<|end|> <\\|turn|> é\n"), ("user", ""), ("assistant", " <|"), ("assistant", "|>\n\n x")]
    rows = [(1, k, r, t) for k, (r, t) in enumerate(turns)] + [(2, 0, "assistant", None), (3, None, None, "x"), (None, 0, "user", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.check_records(chat.format_conversations(table, TOKENIZER)).collect()}
    loss = "".join(t for r, t in turns if r == "assistant")
    assert got[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert (got[2].n_turns, got[2].loss_chars, got[3].n_turns, got[None].n_turns) == (1, 0, 1, 1)


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.org", "", "block"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    cases = {"http://X.Example.NET/en/1?q": ("x.example.net", "/en/1", "example.net/en/", "allow"), "http://example.net/de#x": ("example.net", "/de", "net/", "block"),
             "http://b.net": ("b.net", "", None, "allow"), "//c.net/": ("", "", None, "allow"), None: ("", "", None, "allow"),
             "ftp://a.org?x": ("a.org", "", "a.org", "block"), "http://ba.org/": ("ba.org", "/", None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, verdict string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_pages(pages, rules).collect()} == cases


def test_vectors_link_as_in_brute_force(spark, files):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(60, 16))
    rows = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.2, base[:3], base[:2] * 2])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    table = spark.createDataFrame([*((k, v.tolist()) for k, v in enumerate(rows)), *((100 + k, v) for k, v in enumerate(odd))], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(table, files, shard_rows=30, overlap=2).collect()}
    want = components(len(rows), lambda a, b: near[a, b])
    assert [got[k].n_links for k in range(len(rows))] == (near.sum(1) - 1).tolist()
    assert [got[k].component_id for k in range(len(rows))] == want
    assert all(got[100 + k].n_links == 0 and got[100 + k].kept for k in range(len(odd)))


def test_grades_on_held_out_documents(spark):
    rng = random.Random(1)
    made = [(" ".join(words(rng, 80, 20_000) + (["awful"] * 2 if k % 5 == 0 else ["junk###"] * 3 if k % 5 == 1 else [])), min(k % 5, 2)) for k in range(600)]
    table = docs_table(spark, [t for t, _ in made] + [None, ""])
    ratings = spark.createDataFrame([(k, g) for k, (_, g) in enumerate(made[:400])] + [(500, None)], "doc_id long, grade int")
    got = {r.doc_id: r for r in quality.score_documents(table, quality.grade_model(table, ratings, 3)).collect()}
    assert np.mean([got[k].accepted == (made[k][1] == 2) for k in range(400, 600)]) > 0.97
    assert quality.grade_model(table, ratings.limit(0), 3) is None and quality.score_documents(table, None).where("accepted").count() == 602


def test_empty_tables_give_empty_results(spark, files):
    none = docs_table(spark, [])
    path = files.path("tokens")
    token_files.write_token_files(none, path, TOKENIZER, 2)
    results = [token_files.read_documents(spark, path), packing.pack_documents(none, TOKENIZER, 0), simhash.near_duplicates(none, 4, 4, files),
               lines.dedupe_lines(none, files), passages.remove_repeated_passages(none, files),
               decontaminate.find_leaks(none, none.select(none.doc_id.alias("item_id"), "text"), files),
               embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), files)]
    assert [r.count() for r in results] == [0] * len(results)


def test_dense_groups_just_within_reach_keep_their_links(spark, files):
    rng = np.random.default_rng(8)
    centre = rng.normal(size=64)
    centre /= np.linalg.norm(centre)
    groups = []
    for _ in range(4):
        other = rng.normal(size=64)
        other -= other @ centre * centre
        groups.append(centre + 0.3 * other / np.linalg.norm(other) + rng.normal(size=(100, 64)) * 0.004)
    rows = np.concatenate([*groups, rng.normal(size=(300, 64))])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9).sum(1) - 1
    assert near[:400].mean() > 300
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rows)], "vec_id long, embedding array<double>")
    for most in (20_000, 100):
        got = {r.vec_id: r.n_links for r in embeddings.near_duplicate_vectors(table, files, shard_rows=200, most_searched=most).collect()}
        assert sum(got.values()) >= 0.95 * near.sum() and all(got[k] <= near[k] for k in got)
