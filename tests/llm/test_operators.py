"""The text operators on small rows made up here, against plain versions of the same computation."""

import hashlib
import itertools
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import (
    byte_bpe,
    compression,
    hash_tree,
    jaccard_join,
    pseudo_likelihood,
    rule_votes,
    soft_mixing,
    token_codes,
    toxicity,
    tree_forest,
)
from shelfwise.llm.components import connect
from shelfwise.llm.words import word_hashes

DOCS = "doc_id bigint, text string, score string, _copy int"


def words(seed: int, n: int) -> str:
    """Invented prose."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("aeioulmnrst", k=r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = words(1, 120)
    texts = [base, base, base + " end", base.replace(" ", "\n", 3), words(2, 50), words(3, 3000), "", None, "one two", "One  TWO", " \t\n", "ä€😀 it's 12  ok\r\n\r\nx"]
    return [(i, t, "extra", 1) for i, t in enumerate(texts, 5)] + [(None, base, None, None), (5, base, "extra", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_one_more_shard_takes_keys_only_into_itself(spark):
    trees = {n: hash_tree.even_tree(n) for n in range(1, 14)}
    places = spark.range(20_000).select(*[hash_tree.shard_of(F.col("id"), t).alias(str(n)) for n, t in trees.items()]).toPandas()
    for n in range(1, 13):
        before, after = places[str(n)], places[str(n + 1)]
        assert set(after[before != after]) == {n}
        assert abs((after == n).mean() - 1 / (n + 1)) < 0.02 and before.nunique() == n


def test_a_new_weight_moves_keys_only_into_that_shard(spark):
    tree = hash_tree.even_tree(8)
    heavier = [hash_tree.Shard(s.number, s.region, s.rack, 3.0 if s.number == 5 else 1.0) for s in tree]
    key = F.col("id")
    found = spark.range(20_000).select(hash_tree.path_of(key, tree).alias("a"), hash_tree.shard_of(key, heavier).alias("b"), hash_tree.shard_of(key, hash_tree.grow(tree)).alias("c"))
    where = {s.number: (s.region, s.rack) for s in tree}
    for r in found.collect():
        assert where[r.a.shard] == (r.a.region, r.a.rack)
        assert r.b in (r.a.shard, 5) and r.c in (r.a.shard, 8)
    assert abs(found.filter("b = 5").count() / 20_000 - 0.3) < 0.02


def test_written_shards_hold_all_rows(spark, docs, tmp_path):
    hash_tree.write_shards(docs, hash_tree.even_tree(3), "doc_id", str(tmp_path / "shards"))
    found = spark.read.parquet(str(tmp_path / "shards"))
    assert found.count() == docs.count()
    assert found.filter(F.col("_shard") != hash_tree.shard_of(F.col("doc_id"), hash_tree.even_tree(3))).count() == 0


def test_slots_have_no_gaps(spark):
    rows = spark.range(1_000).select((F.col("id") % 300).alias("k"), (F.col("id") % 3).alias("shard"))
    found = hash_tree.number_slots(rows, "shard", "k").toPandas()
    for _, part in found.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))


def test_codes_give_any_token_without_decoding():
    ids = np.array([0, 255, 256, 65_535, 65_536, 2**32 - 1, *np.random.default_rng(1).integers(0, 60_000, 3_000)], "<u4")
    segment = token_codes.Segment(token_codes.encode_segment(ids))
    assert [segment[i] for i in range(len(ids))] == ids.tolist()
    assert (segment.decode() == ids).all()
    assert len(token_codes.Segment(token_codes.encode_segment(ids[:0])).decode()) == 0


def test_word_encoder_agrees_with_the_whole_tokenizer(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_codes, "REMEMBERED_WORDS", 500)  # forgets words on the way
    source = open(tokenizer("word_bpe_49k.json")).read()
    plain, encoder, r = Tokenizer.from_str(source), token_codes.WordEncoder(source), random.Random(2)
    plain.encode_special_tokens = True
    common = [chr(i) for i in range(0x20, 0x180)] + list("sstmdlrevaeiou    ")
    strange = [chr(i) for i in range(1, 0x250)] + list("  \n0Σσς한😀") + ["\u0301", "\u030a", "<|endoftext|>"]
    for i in range(4_000):
        text = "".join(r.choices(strange if i % 3 == 0 else common, k=r.randint(1, 30)))
        assert encoder.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_written_codes_hold_the_tokenizers_ids(spark, docs, rows, empty, tmp_path):
    from tokenizers import Tokenizer

    path, source = str(tmp_path / "codes"), open(tokenizer("word_bpe_49k.json")).read()
    token_codes.write_codes(docs, source, path)
    found = token_codes.digest_documents(token_codes.read_segments(spark, path)).toPandas().sort_values("start")
    plain = Tokenizer.from_str(source)
    plain.encode_special_tokens = True
    want = {r[0]: [*plain.encode(r[1] or "", add_special_tokens=False).ids, 2] for r in rows}
    assert len(found) == len(rows) and found.start.iloc[0] == 0
    assert (found.start + found.n_tokens).iloc[:-1].tolist() == found.start.iloc[1:].tolist()
    for r in found.dropna().itertuples():
        ids = want[int(r.doc_id)]
        assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
    last = found.iloc[-1]
    assert [token_codes.token_at(spark, path, int(last.start) + i) for i in range(3)] == want[int(last.doc_id)][:3]
    token_codes.write_codes(empty, source, path + "-none")
    assert token_codes.digest_documents(token_codes.read_segments(spark, path + "-none")).count() == 0


def test_byte_bpe_agrees_with_the_public_encoder(spark, docs, rows, empty):
    import tiktoken

    tokens = byte_bpe.load_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    found = byte_bpe.digest_token_ids(spark, docs).collect()
    want = {r[0]: r[1] or "" for r in rows}
    for r in found:
        ids = np.array(plain.encode_ordinary(want[r.doc_id]), "<u4").tobytes()
        assert (r.ids_sha256, r.decoded_sha256) == (hashlib.sha256(ids).hexdigest(), hashlib.sha256(want[r.doc_id].encode()).hexdigest())
    assert byte_bpe.digest_token_ids(spark, empty).count() == 0


def test_similar_documents_match_all_pairs(docs, rows, empty):
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    found = {r.doc_id: r for r in jaccard_join.join_similar(docs, 3, 90).collect()}
    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    for i, own in sets.items():
        near = [j for j, other in sets.items() if own and 100 * len(own & other) >= 90 * len(own | other)]
        assert found[i].component_id == min(near, default=i) and found[i].n_shingles == len(own)
    assert found[None].component_id is None
    assert jaccard_join.join_similar(empty).count() == 0


def test_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 70), (70, 90), (8, 8)], "a long, b long")
    found = {r.node: r.component for r in connect(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 70: 70, 90: 70}


def test_forest_finds_close_vectors(spark):
    r = np.random.default_rng(3)
    base = r.standard_normal((300, 16))
    near = base[:100] + 0.05 * r.standard_normal((100, 16))
    vectors = [v.tolist() for v in [*base, *near, base[0]]] + [None, [0.0] * 16, [float("nan")] * 16, [1.0], [None] * 16]
    found = tree_forest.link_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"))
    found = found.toPandas().set_index("vec_id").sort_index()
    unit = tree_forest.unit(np.array(vectors[:401]))
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert found.n_links.sum() >= 0.99 * links.sum() and (found.n_links[:401] <= links).all()
    assert (found.n_links[401:] == 0).all() and found.kept[401:].all() and found.component_id[400] == 0


def test_forest_grows_with_the_vectors_and_spares_dense_groups(spark):
    """One vector in four belongs to one tight group; pairs and vectors of two other lengths lie among the rest."""
    r = np.random.default_rng(5)
    base = r.standard_normal((6_000, 24))
    vectors = np.concatenate([base, base[:400] + 0.05 * r.standard_normal((400, 24)), base[0] + 0.1 * r.standard_normal((2_000, 24))])
    short, shorter = r.standard_normal((2_000, 8)), [[1.0, 0.0], [1.0, 0.1], [0.0, 1.0]]
    rows = list(enumerate([*vectors.tolist(), *short.tolist(), *shorter]))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = tree_forest.link_vectors(table).toPandas().set_index("vec_id").sort_index()
    links = []
    for part in (vectors, short, np.array(shorter)):
        unit = tree_forest.unit(part)
        links += ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()
    assert (found.n_links <= links).all()
    for part in (slice(0, 6_400), slice(6_400, 8_400), slice(8_400, 10_403)):
        assert found.n_links.iloc[part].sum() >= 0.97 * sum(links[part])
    assert found.n_links.iloc[-3:].tolist() == [1, 1, 0]

    places = tree_forest.place_vectors(table.withColumnRenamed("vec_id", "unit"))
    sizes = places.groupBy("leaf").count().toPandas()
    assert sizes["count"][sizes.leaf > 0].max() <= tree_forest.MOST


@pytest.mark.parametrize("d", [1, 2, 64, 768])
def test_short_codes_rule_out_only_vectors_without_a_close_one(d):
    r = np.random.default_rng(d)
    vectors = r.standard_normal((300, d)) * np.exp(r.standard_normal((300, d)))
    vectors[:40] = vectors[40:80] + 0.45 * np.abs(vectors[40:80]).mean() * r.standard_normal((40, d))  # many near the limit
    codes = pa.chunked_array([[row.tobytes() for row in tree_forest.pack(vectors)]])
    assert {len(x) for x in codes.to_pylist()} == {d + 4}
    unit = tree_forest.unit(vectors)
    cosines = unit @ unit.T
    np.fill_diagonal(cosines, -1)
    for least in (0.9, float(np.median(cosines.max(axis=1)))):
        maybe = tree_forest.maybe_close(codes, least)
        assert maybe[(cosines >= least).any(axis=1)].all()
        assert not maybe[(cosines < least - 0.1).all(axis=1)].any()


def test_rules_reject_symbols_and_repetition(spark, docs, empty):
    clean = [(i, words(i, 60).replace(" m", ". M"), None, 0) for i in range(100, 180)]
    # made-up junk: a symbol behind every word, and one line again and again
    junk = [(i, words(i, 60).replace(" ", "&&& "), None, 0) for i in range(200, 220)] + [(300, "\n".join([words(9, 9)] * 9), None, 0)]
    table = rule_votes.measure(spark.createDataFrame(clean + junk, DOCS))
    m = F.col("_measured")
    model = rule_votes.fit_votes(table.filter(~rule_votes.base_failed(m)).select(rule_votes.votes(m).alias("votes")))
    kept = {r.doc_id for r in table.filter(rule_votes.verdict(model, m)).collect()}
    assert kept == {r[0] for r in clean}
    counts = {r.doc_id: r._measured for r in rule_votes.measure(docs).collect()}
    assert (counts[11].n_words, counts[12].n_words, counts[14].n_words, counts[15].n_words) == (0, 0, 2, 0)
    assert rule_votes.fit_votes(rule_votes.measure(empty).select(rule_votes.votes(m).alias("votes"))) == rule_votes.VoteModel()


@pytest.mark.parametrize("module", [toxicity, compression])
def test_classifiers_tell_unseen_texts_apart(module):
    mark = "you worthless clown "  # a made-up insult
    texts = [words(i, 80) + (" " + mark if i % 2 else "") * 5 for i in range(300)]
    labels = np.arange(300) % 2.0
    model = module.fit(texts[:200], labels[:200])
    assert (((model.score(texts[200:]) > 0.5) == labels[200:]).mean()) > 0.95
    assert 0 <= model.score([""])[0] <= 1


def test_empty_texts_score_as_their_labels_say():
    texts = [words(i, 80) for i in range(200)] + [""] * 30
    labels = np.arange(200) % 2.0
    for label in (0.0, 1.0):
        model = compression.fit(texts, np.append(labels, [label] * 30))
        assert (model.score(["", texts[0], ""])[[0, 2]] > 0.9).tolist() == [label == 1] * 2
        assert model.score([""])[0] > 0.9 or model.score([""])[0] < 0.1


def test_mix_reaches_its_targets(spark, docs, empty):
    texts = [(i, words(i, 40) + (" äöü" * 20 if i % 4 == 0 else ""), None, 0) for i in range(200)]
    known = spark.createDataFrame([(i, "umlauts" if i % 4 == 0 else "plain") for i in range(0, 100)], "doc_id long, domain string")
    rates = soft_mixing.mixing_rates(spark.createDataFrame(texts, DOCS), known, {"umlauts": 1, "plain": 1}).toPandas()
    mix = (rates.n_tokens * rates.rate).groupby(rates.domain).sum()
    assert abs(mix["umlauts"] / mix.sum() - 0.5) < 0.02 and (rates.rate >= 0).all()
    assert soft_mixing.mixing_rates(docs, known.limit(0), {"plain": 1}).count() == docs.count()
    assert soft_mixing.mixing_rates(empty, known, {"plain": 1}).count() == 0


def test_language_model_prefers_the_order_it_has_seen(spark, docs, empty):
    sentence = "the quick fox jumps over that lazy dog near an old stone bridge".split()
    texts = spark.createDataFrame([(i, " ".join(sentence * 40), None, 0) for i in range(60)], DOCS)
    model = pseudo_likelihood.fit(texts)
    mixed = random.Random(5).sample(sentence * 40, 40 * len(sentence))
    pair = spark.createDataFrame([(1, " ".join(sentence * 40)), (2, " ".join(mixed)), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in pseudo_likelihood.score(pair, model).collect()}
    assert found[1].log_likelihood > found[2].log_likelihood and found[3].mean_log_probability is None
    assert pseudo_likelihood.score(docs, pseudo_likelihood.fit(docs)).count() == docs.count()
    assert pseudo_likelihood.score(empty, pseudo_likelihood.fit(empty)).count() == 0


def test_rare_words_do_not_pass_for_the_common_word_of_their_column(spark, monkeypatch):
    def column(word):
        return int(pseudo_likelihood.columns_of(word_hashes([word]))[0][0])

    # made-up misspellings that share the column of "bridge"
    once, never = itertools.islice((w for i in itertools.count() if column(w := f"bridge{i}") == column("bridge")), 2)
    texts = [(i, "an old stone bridge over there " * 20) for i in range(30)] + [(30, f"an old stone {once} over there")]
    texts = spark.createDataFrame(texts, "doc_id long, text string")
    tries = spark.createDataFrame([(i, f"an old stone {w} over there") for i, w in enumerate(["bridge", once, never])], "doc_id long, text string")

    def scores():
        found = pseudo_likelihood.score(tries, pseudo_likelihood.fit(texts)).toPandas().sort_values("doc_id")
        return found.log_likelihood.to_numpy()

    held = scores()
    assert np.allclose(held[0] - held[1:], np.log([600, 600 / pseudo_likelihood.UNSEEN]), atol=1e-3)
    monkeypatch.setattr(pseudo_likelihood, "COMMON", 1)  # all counts are joined
    assert np.allclose(scores(), held, atol=1e-3)


def test_every_word_is_predicted_once_in_training():
    texts = [words(i, n) for i, n in enumerate((1, 2, 50, 333))]

    def hidden(parts):
        """The columns that each round hides, by the batches that the texts come in."""
        found = []
        for turn in range(pseudo_likelihood.ROUNDS):
            found.append([])
            for part in parts:
                columns = pseudo_likelihood.columns_of(word_hashes(part))
                row, places = pseudo_likelihood.padded(columns)
                found[-1] += row[pseudo_likelihood.hidden_places(columns, places, turn)].tolist()
        return [sorted(x) for x in found]

    everything = np.concatenate(pseudo_likelihood.columns_of(word_hashes(texts)))
    assert sorted(sum(hidden([texts]), [])) == sorted(everything.tolist())
    assert hidden([texts]) == hidden([texts[:1], texts[1:3], texts[3:]])


def test_language_model_learns_the_order_of_all_words(spark):
    sentence = words(4, 32).split()
    texts = spark.createDataFrame([(" ".join(sentence),)] * 1_000, "text string").coalesce(1)
    mixed = random.Random(5).sample(sentence, len(sentence))
    tries = spark.createDataFrame([(0, " ".join(sentence)), (1, " ".join(mixed))], "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.mean_log_probability for r in pseudo_likelihood.score(tries, pseudo_likelihood.fit(texts)).collect()}
    assert found[0] > found[1] + 1


def test_mix_reaches_targets_of_domains_that_overlap(spark):
    # made-up posteriors of 0.6 and 0.4: each group belongs to both domains in part
    steps = (((math.log(0.6), math.log(0.4)), (math.log(0.4), math.log(0.6))),)
    model = soft_mixing.DomainModel(("a", "b"), (0.0, 0.0), steps)
    measured = spark.createDataFrame([(i, 10, [i % 2]) for i in range(100)], "doc_id long, n_tokens long, profile array<int>")
    for share in (0.58, 0.45):
        rates = soft_mixing.fit_rates(measured, model, {"a": share, "b": 1 - share}).toPandas()
        mix = sum(rates.n_tokens * rates.rate * rates.domains.str[0]) / sum(rates.n_tokens * rates.rate)
        assert abs(mix - share) < 2e-3 and (rates.rate >= 0).all()


def test_long_texts_need_variety_too(spark):
    # made-up counts: words, distinct words and the vote on variety
    cases = [(1_000, 200, -1), (1_001, 200, -1), (1_001, 260, 0), (100_000, 2_000, -1), (100_000, 8_000, 0), (100, 50, 1)]
    others = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stops", "n_capitals")
    table = spark.createDataFrame(cases, "n_words long, n_distinct long, vote int")
    m = F.struct("n_words", "n_distinct", *[F.lit(1).alias(x) for x in others])
    assert all(r.cast == r.vote for r in table.select("vote", F.element_at(rule_votes.votes(m), -1).alias("cast")).collect())


def test_rates_solve_the_nonnegative_least_squares(spark, monkeypatch):
    monkeypatch.setattr(soft_mixing, "STEPS_AHEAD", 50)  # several passes
    r = np.random.default_rng(8)
    # made-up posteriors of three domains that overlap much, and targets that only rates of zero can meet
    table = r.dirichlet([0.7] * 3, 6)
    steps = (tuple(tuple(np.log(row).tolist()) for row in table),)
    model = soft_mixing.DomainModel(("a", "b", "c"), (0.0,) * 3, steps)
    rows = [(i, int(r.integers(5, 500)), [i % 6]) for i in range(120)]
    measured = spark.createDataFrame(rows, "doc_id long, n_tokens long, profile array<int>")
    found = soft_mixing.fit_rates(measured, model, {"a": 0.9, "b": 0.05, "c": 0.05}, tokens=20_000).collect()
    n = np.array([x.n_tokens for x in found], float)
    p, rate = np.array([x.domains for x in found]), np.array([x.rate for x in found])
    there, wanted, even = n @ p, np.array([0.9, 0.05, 0.05]) * 20_000, 20_000 / n.sum()

    def loss(x):
        return (((n * x) @ p - wanted) ** 2 / there).sum() / 2 + soft_mixing.RIDGE / 2 * (n * (x - even) ** 2).sum()

    best = np.full(6, even)
    for _ in range(200_000):
        best = np.maximum(0, best - (p @ (((n * best) @ p - wanted) / there) + soft_mixing.RIDGE * (best - even)) / (1 + soft_mixing.RIDGE))
    assert (best == 0).any() and loss(rate) <= loss(best) * (1 + 1e-3)
    assert np.allclose(rate, best, atol=0.01 * even)
