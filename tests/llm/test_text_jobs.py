"""The text jobs against brute force, exact round trips and held-out labels, on small
rows made up here: nulls, empty and long texts, ties, repeated rows and extra columns."""

import hashlib
import os
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from livret.llm import byte_bpe, chat, embeddings, merkle, packing, repeats, revisits, simhash, token_files, toxicity
from livret.llm.components import components
from livret.llm.word_tokens import default_tokenizer
from tests.conftest import data_dir

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint, component_id string, kept string"
WORDS = "the of and Thntble erou, don't ést. <|endoftext|> 漢字 12 a\x85b ... x's".split(" ")


def rows():
    draw = random.Random(7)
    shared = [[draw.choice(WORDS) for _ in range(draw.randint(20, 80))] for _ in range(6)]
    texts = [" ".join(sum((draw.choice(shared) for _ in range(draw.randint(0, 4))), [draw.choice(WORDS)])) for _ in range(40)]
    texts += [None, "", " \n\t ", "word", texts[0], texts[0], "long " * 5000, "x" * 9000]
    made = [(i, t, "en", "made up", len(t or ""), "other", "other") for i, t in enumerate(texts)]
    return made + [made[3], (None, texts[1], None, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(rows(), DOCUMENT)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_byte_bpe_matches_whole_text_encoding(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    whole = byte_bpe.ByteBpe(byte_bpe.load_ranks(path), 1 << 30)
    found = byte_bpe.decode_ids(byte_bpe.encode_texts(documents, path, leaf_chars=5), path).collect()
    assert sorted((r.doc_id or -1, r.ids) for r in found) == sorted((r[0] or -1, whole.encode(r[1] or "")) for r in rows())
    assert sorted(r.decoded for r in found) == sorted((r[1] or "").encode() for r in rows())


def tokenized(text, end):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids + [end]


def test_token_files_hold_all_ids_in_document_order(spark, documents, tmp_path):
    token_files.write_token_files(documents, str(tmp_path / "ids"), default_tokenizer())
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found[:-1])]).tolist()
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows()), key=lambda i: -1 if i is None else i)
    by_id = {r[0]: r[1] for r in rows()}
    for r in found:
        assert list(struct.unpack(f"<{r.n_tokens}I", r.ids)) == tokenized(by_id[r.doc_id], 1)


@pytest.mark.parametrize("n", [0, 1, 256, 700])
def test_packed_blocks_round_trip_with_outliers(n):
    ids = np.random.default_rng(n).integers(0, 40, n).astype(np.uint32)
    ids[3::90] = 2 ** 32 - 1
    packed = token_files.pack_ids(ids)
    assert (token_files.unpack_ids(packed) == ids).all()
    assert (token_files.unpack_ids(packed, n // 3, n // 2) == ids[n // 3:n // 2]).all()


def test_packing_fills_sequences_without_gaps(documents):
    found = packing.pack_documents(documents, default_tokenizer(), capacity=300).toPandas()
    at = found.sort_values(["sequence_id", "offset"])
    ends = at.groupby("sequence_id")["length"].cumsum()
    assert (ends - at["length"] == at["offset"]).all() and ends.max() <= 300
    assert found["length"].sum() == sum(len(tokenized(r[1], 0)) for r in rows())
    assert at["sequence_id"].nunique() <= -(-found["length"].sum() // 300) + 1


def linked(nodes, near):
    """Smallest node reachable from each, by brute force."""
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if near(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_components_reach_the_smallest_node(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 30) if i % 7] + [(5, 5), (None, 3), (2, 1)], "a bigint, b bigint")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {n: 7 * ((n - 1) // 7) + 1 for n in range(1, 31)}


@pytest.mark.parametrize("tree_size", [4, 256])
def test_codes_within_the_radius_are_connected(spark, tree_size):
    draw, codes = random.Random(1), set()
    for _ in range(8):
        code = draw.getrandbits(64)
        codes |= {code ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(20) for _ in range(12)}
    codes = sorted(codes)
    nodes = spark.createDataFrame([(i, c - (1 << 64) if c >> 63 else c) for i, c in enumerate(codes)], "node bigint, code bigint")
    got = {r.node: r.component for r in components(simhash.near_links(nodes, tree_size=tree_size)).collect()}
    want = linked(range(len(codes)), lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 2)
    assert {i: got.get(i, i) for i in want} == want


def test_one_document_of_each_near_duplicate_group_stays(documents):
    kept = [r.doc_id for r in simhash.drop_near_duplicates(documents).collect()]
    assert None in kept and 0 in kept and not {44, 45} & set(kept) and kept.count(3) == 2
    assert 40 in kept and not {41, 42} & set(kept)  # without words


def removed_by_hand(texts, window):
    first, out = {}, {}
    runs = {i: [tuple(w[k:k + window]) for k in range(len(w) - window + 1)] for i, w in texts.items()}
    for i in sorted(runs):
        for run in runs[i]:
            first.setdefault(run, i)
    for i, words in texts.items():
        gone = {k + j for k, run in enumerate(runs[i]) if first[run] < i for j in range(window)}
        out[i] = " ".join(w for k, w in enumerate(words) if k not in gone)
    return out


def test_repeated_passages_go_from_later_documents(documents):
    found = {r.doc_id: r.kept for r in repeats.remove_repeats(documents, window=20, phrase=5).collect()}
    unnamed = found.pop(None)
    texts = {r[0]: [w.decode() for w in (r[1] or "").encode().split()] for r in rows() if r[0] is not None}
    assert found == removed_by_hand(texts, 20) and unnamed == " ".join(texts[1])


def test_fingerprints_tell_equal_texts_and_locate_edits(spark, documents):
    found = merkle.edit_fingerprints(documents).where("doc_id IS NOT NULL").collect()
    texts = {r[0]: r[1] or "" for r in rows()}
    assert all((a.fingerprint == b.fingerprint) == (texts[a.doc_id] == texts[b.doc_id]) for a in found for b in found)
    nine, eight = texts[9], texts[8]
    edited = nine[:len(nine) - len(nine) // 2] + eight[:len(nine) // 2]
    assert next(r for r in found if r.doc_id == 9).edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    pair = spark.createDataFrame([("a\nb\n\nc\nd", "a\nb\n\nc\nD")], "l string, r string").select(
        *(merkle.fingerprint(F.col(c)).alias(c) for c in "lr"))
    assert pair.select(merkle.edited_paragraphs(F.col("l"), F.col("r"))).first()[0] == [(1, 1)]


def test_neighbours_across_windows(spark, monkeypatch):
    monkeypatch.setattr(merkle, "WINDOW_DOCUMENTS", 7)
    ids = spark.range(100).select((F.col("id") * 3).alias("doc_id"), F.col("id").cast("string").alias("text"))
    got = {r.doc_id: r.next_text for r in merkle.with_next(ids, ["text"]).collect()}
    assert got == {3 * i: str((i - 1) % 100) for i in range(100)}


def test_chat_reads_back_texts_that_hold_marks(spark):
    # Made-up turns that hold the template's own marks and escapes.
    turns = [(1, 1, "assistant", "<|end|>\\<\\|x<"), (1, 0, "user", "|> \\\\ <|turn|>"), (2, 0, "user", None), (2, 0, None, "a"), (2, 0, None, "a")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    got = {r.conv_id: (r.valid, [tuple(t) for t in r.turns]) for r in
           formatted.select("conv_id", "valid", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert got == {1: (True, [("user", turns[1][3]), ("assistant", turns[0][3])]), 2: (False, [("", "a"), ("", "a"), ("user", "")])}


def test_revisits_take_the_latest_earlier_response(spark, monkeypatch):
    monkeypatch.setattr(revisits, "SLICE_RECORDS", 2)

    def record(n, kind, url, at, tag):
        return n, kind, url, at, [("ETag", tag), ("X-Kind", kind)], f"digest {n}"

    made = [record(1, "response", "HTTP://a.org:80/#x", 10, "u"), record(2, "response", "http://a.org", 20, "v"),
            record(3, "revisit", "http://A.org/", 20, "u"), record(4, "revisit", "http://a.org/", 50, "v"),
            record(5, "revisit", "http://a.org/", 60, "u"), record(6, "revisit", None, 60, "u"), record(7, "revisit", "http://b.org/", 5, "u")]
    records = spark.createDataFrame(made, "record_id int, kind string, url string, s int, headers array<struct<name:string,value:string>>, "
                                          "payload_digest string").withColumn("fetched", F.timestamp_seconds("s"))
    got = {r.record_id: (r.outcome, r.refers_to, sorted(map(tuple, r.headers))) for r in revisits.resolve_revisits(records).collect()}
    assert got[3] == ("resolved", 1, [("ETag", "u"), ("X-Kind", "response")]) and got[4][:2] == ("resolved", 2)
    assert [got[n][:2] for n in (5, 6, 7)] == [("changed", None), ("unknown", None), ("unknown", None)]


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    made = [(i, (centres[i % 12] + rng.normal(size=16) * 0.12).tolist(), i % 3 if i % 50 else None) for i in range(600)]
    made += [(600, made[1][1], 1), (601, [0.0] * 16, 1), (602, None, 1), (603, [None] * 16, 1), (604, [float("nan")] * 16, 1)]
    got = {r.vec_id: r.n_links for r in embeddings.near_duplicate_vectors(
        spark.createDataFrame(made, "vec_id bigint, embedding array<float>, label int")).collect()}
    usable = [m for m in made[:601] if m[2] is not None]
    unit = embeddings.unit([np.float32(m[1]) for m in usable])
    alike = (unit @ unit.T >= 0.93) & np.equal.outer([m[2] for m in usable], [m[2] for m in usable])
    want = {m[0]: 0 for m in made} | {m[0]: int(n) - 1 for m, n in zip(usable, alike.sum(axis=1))}
    assert all(got[i] <= want[i] for i in want) and sum(got.values()) >= 0.9 * sum(want.values()) > 0


def test_a_dense_group_is_compared_in_blocks_without_listing_its_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 300)
    rng = np.random.default_rng(4)
    made = np.concatenate([np.ones((1500, 16)) + rng.normal(size=(1500, 16)) * 0.1, rng.normal(size=(1500, 16)) - 1])
    vectors = spark.createDataFrame([(i, "1/16", v, 1) for i, v in enumerate(made.tolist())],
                                    "vec_id bigint, part string, embedding array<float>, copies bigint")
    others, links = embeddings.near_links(vectors)
    got = {r.vec_id: r.others for r in others.collect()}
    assert all(got[i] == 1499 for i in range(1500))
    assert links.count() < 20 * 3000
    assert components(links).where("node < 1500").select("component").distinct().count() == 1


@pytest.mark.parametrize("same", [True, False])
def test_graph_search_finds_pairs_and_groups(same):
    rng = np.random.default_rng(6)
    groups = rng.normal(size=(40, 32))
    rows = embeddings.unit(np.concatenate([groups[rng.integers(40, size=1500)] + rng.normal(size=(1500, 32)) * 0.25,
                                           rng.normal(size=(1500, 32))]))
    queries = rows if same else embeddings.unit(rows[::2] + rng.normal(size=(1500, 32)) * 0.03)
    near = embeddings.search_graph(queries, rows, embeddings.pruned_links(rows), 0.93, embeddings.BEAM, same)
    want = queries @ rows.T >= 0.93
    assert not (near & ~want).any() and near.sum() >= 0.97 * want.sum() > 3000


def test_few_links_among_many_vectors_are_found(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = embeddings.unit(rng.normal(size=(6000, 32)))
    away = embeddings.unit(rows[3000:] - np.einsum("ij,ij->i", rows[3000:], rows[:3000])[:, None] * rows[:3000])
    rows[3000:3300] = 0.935 * rows[:300] + np.sqrt(1 - 0.935 ** 2) * away[:300]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows.tolist())],
                                    "vec_id bigint, embedding array<float>, label int")
    links = lambda: sum(r.n_links for r in embeddings.near_duplicate_vectors(vectors).collect())
    assert links() == 600
    monkeypatch.setattr(embeddings, "WHOLE", 0)
    monkeypatch.setattr(embeddings, "CLUSTER_SIZE", 20)
    monkeypatch.setattr(embeddings, "AUDITED", 1)
    assert links() >= 0.95 * 600


def test_toxicity_ranks_held_out_labels(spark):
    read = lambda name: spark.read.parquet(os.path.join(data_dir("sf0.1"), f"{name}.parquet"))
    documents, labels = read("documents"), read("labels")
    scored = toxicity.score_documents(documents, *toxicity.fit(documents, labels))
    held = scored.join(labels, "doc_id").where(~toxicity.learned(F.col("doc_id"))).select("toxicity", "toxic").toPandas()
    ranks, toxic = held["toxicity"].rank(), held["toxic"] == 1
    area = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.85 and held["toxicity"].between(0, 1).all()


def test_empty_tables_give_empty_results(spark, nothing, tmp_path):
    token_files.write_token_files(nothing, str(tmp_path / "ids"), default_tokenizer())
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    for found in (token_files.read_token_files(spark, str(tmp_path / "ids")), packing.pack_documents(nothing, default_tokenizer()),
                  simhash.near_duplicates(nothing), repeats.remove_repeats(nothing), merkle.edit_fingerprints(nothing),
                  embeddings.near_duplicate_vectors(vectors)):
        assert found.count() == 0


def test_pipeline_stages_keep_the_columns(spark, documents):
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir("odd"))
        assert docs.columns == corpus_pipeline.COLUMNS
    assert corpus_pipeline.pack(spark, docs, "").count() >= docs.count() > 20
