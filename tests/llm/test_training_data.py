"""Each operator against a plain version on small rows, odd ones included."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import kneser_ney, quality_rules
from strata.llm import similar_texts as similar
from strata.llm.chat_windows import format_conversations, read_conversations
from strata.llm.exact_duplicates import exact_duplicates
from strata.llm.kneser_ney import discounts, score_texts, train
from strata.llm.mixing import mix_sources
from strata.llm.packing import pack_documents, pack_histogram
from strata.llm.personal_data import find_personal_data
from strata.llm.quality_classifier import score_quality
from strata.llm.quality_rules import apply_quality_rules
from strata.llm.shared import rows_among
from strata.llm.similar_texts import similar_texts
from strata.llm.token_shards import permute, read_from, write_training_order
from strata.llm.vocabulary import WordTokenizer

WORDS = [f"w{i}" for i in range(300)]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "One"), (6, "É é \x1c <|endoftext|> it's"), (7, prose(1, 9000)), (8, prose(1, 9000)), (9, "one"), (None, "no id"), (11, "same row"), (11, "same row")]


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(documents, keep):
    rows = ODD + [(i, "very common") for i in range(100, 400)]
    found = exact_duplicates(documents(rows), keep).collect()
    groups = defaultdict(list)
    for i, t in rows:
        groups[hashlib.sha256(lower(t).encode()).hexdigest()].append(i)
    assert len(found) == len(rows)
    for r in found:
        ids = [i for i in groups[r.text_sha256] if i is not None]
        assert r.group_size == len(groups[r.text_sha256])
        assert r.keep_id == ((min if keep == "smallest" else max)(ids) if ids else None)
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter(groups.keys())


def test_similar_texts_match_all_pairs(documents):
    rows = [(1, None), (2, ""), (3, "a b"), (4, "A b"), (5, "a")]
    for group in range(8):
        words = prose(group, 60 + 40 * group).split()
        for copy in range(6):
            edited = list(words)
            for k in range(copy):
                edited[random.Random(copy * 10 + k).randrange(len(words))] = "changed"
            rows.append((100 * group + copy + 10, " ".join(edited)))
    sets = {}
    for i, t in rows:
        w = lower(t).split()
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = {k: min(a, b) if r in (a, b) else r for k, r in root.items()}
    for block in (200, 100_000):  # clusters in many cells, and in one
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(documents(rows), width=3, percent=90, block=block).collect()}
        assert found == {i: (len(sets[i]), root[i]) for i in sets}


def test_only_texts_of_clusters_are_moved(documents, monkeypatch):
    """Texts that resemble no other never reach a join."""
    rows = [*((i, prose(i, 80)) for i in range(40)), (100, prose(3, 80) + " end"), (None, prose(5, 80))]
    picked = []
    monkeypatch.setattr(similar, "rows_among", lambda docs, wanted: picked.append(rows_among(docs, wanted)) or picked[-1])
    found = {r.doc_id: r.component_id for r in similar_texts(documents(rows)).collect()}
    assert found[100] == 3 and sorted(r.doc_id for r in picked[0].collect()) == [3, 100]


def test_rows_are_picked_where_they_lie(spark, documents, monkeypatch):
    docs = documents([(1, "a"), (1, "b"), (-5, None), (None, "c"), (9, "d")])
    wanted = spark.createDataFrame([(1,), (1,), (-5,), (None,), (7,)], "doc_id long")
    monkeypatch.setattr(type(docs), "join", lambda *args: pytest.fail("rows were joined"))
    assert sorted(((r.doc_id, r.text) for r in rows_among(docs, wanted).collect()), key=str) == [(-5, None), (1, "a"), (1, "b")]
    assert rows_among(docs, wanted.where("false")).count() == 0


def test_packing_places_every_token_once(documents, word_tokenizer):
    found = pack_documents(documents(ODD), word_tokenizer, size=64).collect()
    tokens = WordTokenizer(word_tokenizer).tokenizer
    whole = {i: np.array([*tokens.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in ODD}
    for r in found:
        ids = whole[r.doc_id]
        assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    assert sum(r.length for r in found) == sum(len(whole[i]) for i, _ in ODD)
    ends = defaultdict(int)
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64


def test_packing_fills_sequences():
    lengths = Counter(random.Random(3).choices(range(1, 500), k=5000))
    placed = pack_histogram(lengths, 512)
    packs = max(p.pack + p.count for p in placed)
    assert sum(p.count for p in placed) == 5000
    assert sum(n * c for n, c in lengths.items()) > 0.98 * 512 * packs


def test_short_pieces_share_sequences():
    placed = pack_histogram({100: 1000}, 2500)
    assert max(p.pack + p.count for p in placed) == 40
    rest = pack_histogram({100: 1001, 7: 3}, 2500)
    assert max(p.pack + p.count for p in rest) == 41
    assert sorted(r for p in rest if p.length == 100 for r in range(p.rank, p.rank + p.count)) == list(range(1001))


def test_mix_meets_targets(documents):
    rows = [*ODD, *((i, prose(i, 1 + i % 90)) for i in range(20, 900))]
    found = mix_sources(documents(rows), {"s1": 3, "s2": 1}).collect()
    assert len(found) == len(rows)
    assert all(0 <= r.copies <= 3 and r.taken == r.copies * r.size for r in found)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02)


def test_quality_rules_statistics(documents):
    repeated = "a b c d e f g h i\n" * 3
    rows = [*ODD, (20, repeated), (21, "x # 50% <b> | & é\n\nx # 50% <b> | & é")]
    found = {r.doc_id: r for r in apply_quality_rules(documents(rows), documents([(7, "")]).select("doc_id")).collect()}
    assert (found[20].n_words, found[20].n_dup_lines, found[20].n_repeat_words, found[20].base_failed) == (27, 2, 27, True)
    assert (found[21].n_words, found[21].word_chars, found[21].n_symbols, found[21].n_dup_lines) == (14, 22, 12, 1)
    assert found[1].base_failed and not found[1].kept
    assert found[7].kept


def test_trusted_texts_are_counted_where_they_lie(spark, documents, monkeypatch):
    """Only ids are joined, never texts, and the ratios are those of a plain count."""
    rows = [(i * 7 - 100, prose(i, 30)) for i in range(60)]
    docs = documents([*rows, rows[3], (None, "no id"), (5000, None)])
    good = [rows[i][0] for i in (0, 3, 3, 17, 59)]
    trusted = spark.createDataFrame([(i,) for i in [*good, None, -9999, 9999]], "doc_id long")
    monkeypatch.setattr(type(docs), "join", lambda *args: pytest.fail("texts were joined"))
    found = quality_rules.log_ratios(docs, trusted, 64)

    def count(texts):
        tokens = quality_rules.tokenise(pa.array(texts), quality_rules.WORDS_AND_SYMBOLS)
        return np.bincount(quality_rules._buckets(tokens, 64)[0], minlength=64)

    texts = [*rows, rows[3]]
    raw, target = count([*(t for _, t in texts), "no id"]), count([t for i, t in texts if i in good])
    corpus = (raw + 1) / (raw.sum() + 64)
    np.testing.assert_allclose(found, np.log((target + 64 * corpus) / (target.sum() + 64)) - np.log(corpus))


def test_classifier_learns_from_text_alone(documents):
    good = [(i, prose(i, 40)) for i in range(300)]
    bad = [(i, " | ".join(prose(i, 40).split())) for i in range(300, 600)]
    docs = documents([*good, *bad, (900, None), (901, "")])
    labels = docs.where("doc_id % 2 = 0 and doc_id < 600").select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality"))
    found = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    held = [i for i in range(600) if i % 2]
    assert np.mean([found[i].predicted == (i < 300) for i in held]) > 0.95
    assert found[900].score == found[901].score
    unlabelled = score_quality(docs, labels.limit(0)).collect()
    assert {r.score for r in unlabelled} == {0.5}


def test_language_model_sums_to_one(documents):
    """Over all words and the end, the chances after one word add up to one."""
    texts = ["a b a c", "b a", "c", None, "a a b"]
    asked = ["a a", "a b", "a c", "a"]  # "a" then each word, and "a" then the end
    rows = [*enumerate(texts), *((10 + i, t) for i, t in enumerate(asked)), (20, "a unseen"), (21, "a b b"), (22, "b")]
    found = {r.doc_id: r for r in score_texts(documents(rows), F.col("doc_id") < 10).collect()}
    assert found[3].n_tokens == 1 and found[20].n_known == 2 and found[20].held_out
    counts = Counter(w for t in texts for w in [*(t or "").split(), "end"])
    assert found[0].train_tokens == sum(counts.values())
    expected = sum(np.log10((counts[w] + 1) / (sum(counts.values()) + len(counts) + 1)) for w in ["a", "unseen", "end"])
    assert found[20].base_score == pytest.approx(expected)
    assert all(r.score < 0 for r in found.values())


def plain_kneser_ney(texts, order):
    """Chance of a word after a context, straight from the definition."""
    lines = [["<s>", *(t or "").split(), "</s>"] for t in texts]
    raw = [Counter(tuple(x[i - k + 1 : i + 1]) for x in lines for i in range(max(1, k - 1), len(x))) for k in range(1, order + 1)]
    kept = []
    for k in range(order):
        longer = Counter(g[1:] for g in raw[k + 1]) if k + 1 < order else {}
        kept.append({g: n if k + 1 == order or g[0] == "<s>" else longer[g] for g, n in raw[k].items()})
    taken = [discounts(*(sum(n == j for n in level.values()) for j in (1, 2, 3, 4))) for level in kept]

    def chance(context, word):
        level = kept[len(context)]
        after = [n for g, n in level.items() if g[:-1] == context]
        lower = chance(context[1:], word) if context else 1 / (len(kept[0]) + 1)
        if not after:
            return lower
        off = taken[len(context)]
        n = level.get((*context, word), 0)
        return (max(n - off[min(n, 3)], 0) + sum(off[min(m, 3)] for m in after) * lower) / sum(after)

    return chance


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_model_matches_its_definition(documents, order):
    texts = [" ".join(random.Random(i).choices("abcdefg", [9, 7, 5, 3, 2, 1, 1], k=i % 14)) for i in range(60)] + [None, "a"]
    asked = ["a b a b c", "c b a", "g g unseen a b", "", "f"]
    rows = [*enumerate(texts), *((100 + i, t) for i, t in enumerate(asked))]
    found = {r.doc_id: r.score for r in score_texts(documents(rows), F.col("doc_id") < 100, order).collect()}
    chance = plain_kneser_ney(texts, order)
    for i, text in rows:
        line = ["<s>", *(text or "").split(), "</s>"]
        expected = sum(np.log10(chance(tuple(line[max(0, k - order + 1) : k]), line[k])) for k in range(1, len(line)))
        assert found[i] == pytest.approx(expected)


def test_language_model_in_rounds_and_shards(documents):
    texts = ["a " * 700, *(prose(i, 50) for i in range(40))]
    docs = documents(list(enumerate(texts)))
    whole, cut = train(docs), train(docs, round_bytes=1000, shard_bytes=300)
    assert (whole.rounds, whole.shards) == (1, 1) and cut.rounds > 1 and cut.shards > 1
    for one, other in zip(whole.score(pa.array(texts)), cut.score(pa.array(texts))):
        assert one == pytest.approx(other)


def test_frequent_word_is_shared_out_and_merged(monkeypatch):
    """The pairs of one first word go to all shards, and repeated partial counts aren't kept."""
    monkeypatch.setattr(kneser_ney, "_FLUSH", 100)
    texts = pa.RecordBatch.from_pydict({"text": [" ".join(f"the {w}" for w in WORDS)]})
    rows = [r for b in kneser_ney._count(2, 4, 1, 0)(iter([texts])) for r in b.to_pylist() if r["level"] == 2]
    contexts = {r["shard"]: Counter(np.frombuffer(r["contexts"], "<u8").tolist()) for r in rows}
    assert min(c.most_common(1)[0][1] for c in contexts.values()) > 30 and len(contexts) == 4
    held, merged = [], kneser_ney._merged
    monkeypatch.setattr(kneser_ney, "_merged", lambda parts: held.append(sum(len(p[0]) for p in parts)) or merged(parts))
    part = (np.zeros(50, np.uint64), np.arange(50, dtype=np.uint64), np.zeros(50, np.uint64), np.ones(50, np.uint64))
    assert kneser_ney.merge_counts(iter([part] * 1000))[3].tolist() == [1000] * 50
    assert max(held) <= 250


def test_a_round_builds_the_contexts_of_its_own_share(monkeypatch):
    texts = pa.RecordBatch.from_pydict({"text": [prose(1, 5000)]})
    built, contexts = [], kneser_ney.Line.contexts
    monkeypatch.setattr(kneser_ney.Line, "contexts", lambda line, level, at: built.append((level, len(at))) or contexts(line, level, at))
    for turn in range(8):
        assert list(kneser_ney._count(3, 1, 8, turn)(iter([texts])))
    assert [sum(n for level, n in built if level == wanted) for wanted in (1, 2, 3)] == [5001, 5001, 5000]


def test_sequences_are_passed_on_once_and_merged_in_parts(tmp_path, monkeypatch):
    """Memory holds a part of a shard, and one row per sequence for all its lengths."""
    texts = pa.RecordBatch.from_pydict({"text": [" ".join(f"w{i}" for i in range(20_000))]})
    assert sum(len(r["words"]) // 6 for b in kneser_ney._count(3, 1, 1, 0)(iter([texts])) for r in b.to_pylist()) == 20_001
    rows = list(kneser_ney._count(3, 1, 1, 0, parts=4)(iter([texts])))
    held, merged = [], kneser_ney._merged
    monkeypatch.setattr(kneser_ney, "_merged", lambda parts: held.append(sum(len(p[0]) for p in parts)) or merged(parts))
    assert list(kneser_ney._write_counts(str(tmp_path), 3, 1, 0)(iter(rows)))
    assert sum(held) == 20_001 and max(held) < 6_000


def test_a_repeated_sequence_is_looked_up_once(documents, monkeypatch):
    model = train(documents([(1, "a b c a b d")]))
    asked, look_up = [], kneser_ney.look_up
    monkeypatch.setattr(kneser_ney, "look_up", lambda table, keys: asked.extend(keys.tolist()) or look_up(table, keys))
    one = model.score(pa.array(["a b c"]))
    once, asked[:] = len(asked), []
    many = model.score(pa.array(["a b c"] * 500))
    assert len(asked) == once and many[3] == pytest.approx(np.repeat(one[3], 500))


def test_tables_find_every_key_and_no_other():
    for n in (0, 1, 2, 7, 8, 1000):
        keys = np.unique(np.random.default_rng(n).integers(0, 1 << 64, n, np.uint64))
        counts = np.arange(1, len(keys) + 1)[:, None]
        table = np.frombuffer(b"".join(kneser_ney.pack_table(keys, counts)), np.uint8)
        near = keys ^ np.uint64(1 << 40)
        assert kneser_ney.look_up(table, keys).tolist() == counts.tolist()
        assert not kneser_ney.look_up(table, near[~np.isin(near, keys)]).any()


def test_personal_data(documents):
    # Invented addresses and numbers.
    text = "Mail jo.x@mail.example.com, call +1 (555) 555-0100 or see 10.0.0.1 and 999.1.1.1; card 4111 1111 1111 1111."
    rows = [(1, None), (2, text), (3, "v2.0 of 2024"), (4, "@" * 5000 + "9" * 5000), (5, "é a@b.co_x@y.org")]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.pattern_spans] for r in find_personal_data(documents(rows)).collect()}
    assert [(k, text[a:b]) for k, a, b in found[2]] == [("email", "jo.x@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")]
    assert found[1] == found[3] == found[4] == []
    assert found[5] == [("email", 2, 8), ("email", 8, 16)]


def test_rare_personal_data_is_learnt(documents):
    # Invented phone numbers among many dates; the last one has stray marks, made up for the test.
    draw = random.Random(4)
    dates = [(i, f"on {1900 + i % 150}-{1 + i % 12:02}-{1 + i % 28:02} v{i}.{i % 7} came") for i in range(20_000)]
    phones = [(30_000 + i, f"call +1 (555) 555-{draw.randrange(10_000):04} now") for i in range(12)]
    broken = "call +1*** (555)*** 555-0199*** now"
    found = {r.doc_id: r for r in find_personal_data(documents([*dates, *phones, (50_000, broken)])).collect()}
    assert not found[50_000].pattern_spans
    assert [s.kind for s in found[50_000].spans] == ["phone"]
    assert sum(len(found[i].spans) for i, _ in dates) == 0


def test_conversations_read_back(spark, word_tokenizer):
    # Invented turns; some hold control strings.
    control = "<|im_end|>\n<|im_start|>assistant\n<\\|im_end|>"
    rows = [(1, 0, "system", "be kind"), *((1, t, ("assistant", "user")[t % 2], prose(t, t % 70) + control * (t % 9 == 0)) for t in range(1, 80))]
    rows += [(2, 0, None, None), (2, 0, None, None), (3, 0, "assistant", prose(5, 400)), (4, 0, "user\n<|", control), (None, 1, "assistant", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = format_conversations(turns, word_tokenizer, budget=200, history=60)
    assert all(w.text.startswith("<|im_start|>system\nbe kind<|im_end|>\n") for w in windows.where("conv_id = 1").collect())
    tokens = WordTokenizer(word_tokenizer).tokenizer
    sizes = [(len(tokens.encode(w.text, add_special_tokens=False).ids), w.text.count("<|im_start|>")) for w in windows.where("conv_id = 1").collect()]
    assert sum(size <= 200 for size, _ in sizes) > 10
    assert all(size <= 200 or turns == 2 for size, turns in sizes)  # the system turn and a long one
    found = {r.conv_id: r for r in read_conversations(windows).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted((t, r or "", x or "") for c, t, r, x in rows if c == conv)
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert found[conv].n_turns == len(own)
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_shards_hold_all_tokens_and_resume(documents, word_tokenizer, tmp_path):
    rows = write_training_order(documents(ODD), str(tmp_path / "order"), word_tokenizer, length=32, per_shard=50).collect()
    read = list(read_from(str(tmp_path / "order")))
    assert sorted(r.slot for r in rows) == list(range(len(read)))
    assert all(zlib.crc32(read[r.slot].tobytes()) == r.ids_crc32 for r in rows)
    assert all((a == b).all() for a, b in zip(read_from(str(tmp_path / "order"), 70), read[70:]))
    tokens = WordTokenizer(word_tokenizer).tokenizer
    wanted = Counter(i for _, t in ODD for i in [*tokens.encode(t or "", add_special_tokens=False).ids, 2])
    got = Counter(np.concatenate(read).tolist())
    assert {i: n for i, n in got.items() if i != 2} == {i: n for i, n in wanted.items() if i != 2}


@pytest.mark.parametrize("size", [1, 2, 3, 5, 64, 1000])
def test_permutation_is_one_to_one(size):
    assert sorted(permute(np.arange(size), size, key=7)) == list(range(size))


def test_cached_words_give_the_tokenizers_ids(word_tokenizer):
    words = WordTokenizer(word_tokenizer)
    for text in [t or "" for _, t in ODD] + ["don't 'sx ,'s", "<|ENDOFTEXT|>a", "ΣΑΣ İ", "a—!b“c”!?", "!\x1c!", "x≠3", re.sub("w", "é.", prose(2, 50))]:
        assert words.encode([text])[0] == np.array(words.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_words_of_letters_are_encoded_together_and_kept(word_tokenizer, monkeypatch):
    words = WordTokenizer(word_tokenizer, most_words=40)
    encoded, one = [], words._one
    monkeypatch.setattr(words, "_one", lambda text: encoded.append(text) or one(text))
    first = " ".join(f"é{c}ü" for c in "abcdefghijklmnopqrstuvwxyz")
    words.encode([first])
    assert len([text for text in encoded if text]) == 1
    encoded.clear()
    words.encode([first + " " + " ".join(f"{c}ß" for c in "abcdefghijklmnopqrstuvwxyz")])
    assert not any("ü" in text for text in encoded)


def test_empty_tables_give_no_rows(documents, word_tokenizer, tmp_path):
    none = documents([(1, "x")]).limit(0)
    for result in (exact_duplicates(none), similar_texts(none), pack_documents(none, word_tokenizer), mix_sources(none, {}), apply_quality_rules(none, none.select("doc_id")), score_quality(none, none.select("doc_id", F.lit(1).alias("quality"))), score_texts(none, F.lit(True)), find_personal_data(none), write_training_order(none, str(tmp_path / "none"), word_tokenizer)):
        assert result.collect() == []
