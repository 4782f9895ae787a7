import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm.attention import STRIDE, WIDTH, WINDOW, Predictor, fit, gradients, initial_weights
from tidemark.llm.bpe import encode_documents, tokenizer_file
from tidemark.llm.language_model import FREQUENT, OUTSIDE, Model, gather, is_held_out, normal_text, score_documents, subword_encoder, subword_scores
from tidemark.llm.packing import END_ID, hilbert_keys, pack_documents


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


def test_encoding_equals_the_library_and_decodes_back(docs, texts, library):
    want = Counter((i, tuple(library.encode(t or "", add_special_tokens=False).ids), t or "") for i, t in texts)
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in encode_documents(docs, tokenizer_file()).collect()) == want


def test_packing_keeps_every_token_once_without_padding(docs, texts, library):
    pieces = pack_documents(docs, tokenizer_file(), tokens=64).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append((p.start, ids.tolist()))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        size = sum(n for _, n in parts)
        assert size <= 64 and size & (size - 1) == 0
    want = defaultdict(list)
    for i, t in texts:
        want[i] += [*library.encode(t or "", add_special_tokens=False).ids, END_ID]
    assert {i: Counter(x for _, ids in p for x in ids) for i, p in documents.items()} == {i: Counter(x) for i, x in want.items()}
    once = [i for i, n in Counter(i for i, _ in texts).items() if n == 1]
    assert all([x for _, ids in sorted(documents[i]) for x in ids] == want[i] for i in once)


def test_hilbert_keys_step_to_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_word_scores_equal_plain_counts(docs, texts):
    words = [(i, [*(t or "").encode().lower().split(), None]) for i, t in texts]
    counts = Counter(w for i, ws in words if zlib.crc32(str(i).encode()) % 10 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    got = score_documents(docs, tokenizer_file()).collect()
    assert all(r.train_tokens == total and r.score < 0 and r.held_out == is_held_out(r.doc_id) for r in got)
    want = sorted(
        (str(i), len(ws), sum(counts[w] > 0 for w in ws), round(sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in ws), 6))
        for i, ws in words
    )
    for row, (*exact, score) in zip(sorted((str(r.doc_id), r.n_tokens, r.n_known, r.base_score) for r in got), want, strict=True):
        assert list(row[:3]) == exact and row[3] == pytest.approx(score, abs=1e-5)


def test_attention_beats_word_counts_on_held_out_documents(spark, sf01):
    rows = score_documents(spark.read.parquet(f"{sf01}/documents.parquet"), tokenizer_file()).where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_training_windows_foretell_every_subword_of_all_training_documents(docs, texts):
    bpe = subword_encoder(tokenizer_file())
    want = Counter()
    for text in (t for i, t in texts if not is_held_out(i)):
        tokens = [bpe.end, *bpe.encode([normal_text(text)])[0].tolist(), bpe.end]
        want.update(zip(tokens, tokens[1:]))
    facts = gather((pa.scalar(0),), docs.select("doc_id", "text").toArrow(), tokenizer_file())
    got = Counter()
    for ids in facts["ids"].drop_null().to_pylist():
        windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(ids, "<u2"), WINDOW + 1)[::WINDOW]
        got.update((a, b) for w in windows.tolist() for a, b in zip(w, w[1:]) if OUTSIDE not in (a, b))
    assert got == want


def test_the_model_foretells_what_it_has_learnt():
    # A cycle of twelve classes, each its own subword, in one long text.
    cycle = np.tile(np.arange(1, 13), 200)
    windows = np.lib.stride_tricks.sliding_window_view(cycle, WINDOW + 1)
    weights = fit(initial_weights(3 * FREQUENT), windows, 1500, 0.02)
    model = Model(weights, np.arange(14), np.ones(14), np.ones(14, bool))
    ids, chosen, _ = subword_scores(model, cycle, np.array([0, len(cycle)]), 13)
    assert ids.tolist() == [*cycle, 13] and (chosen[WINDOW:-1] > -0.1).all()


def plain_attention(w, seen):
    """Natural log probability of each class after each place of one window, by the textbook formula."""
    h = w["embed"][seen] + w["place"]
    attention = np.tril(np.exp(h @ w["query"] @ (h @ w["key"]).T / np.sqrt(WIDTH)))
    z = h + attention / attention.sum(axis=1, keepdims=True) @ h @ w["value"] @ w["mix"]
    logits = z @ w["out"] + w["bias"]
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


@pytest.fixture
def exact_weights():
    random = np.random.default_rng(3)
    return {n: x + random.normal(size=x.shape) / 5 for n, x in initial_weights(3 * FREQUENT).items()}


def single(w):
    return {n: x.astype(np.float32) for n, x in w.items()}


def test_predictions_equal_the_plain_formula(exact_weights):
    windows = np.random.default_rng(4).integers(0, 3 * FREQUENT, (150, WINDOW + 1))
    group = (np.arange(3 * FREQUENT) % 3 == 0).astype(np.float32)
    seen, following = windows[:, :-1], windows[:, 1 + WINDOW - STRIDE :]
    chosen, within = Predictor(single(exact_weights), group).log_probabilities(seen, following)
    want = np.stack([plain_attention(exact_weights, x)[-STRIDE:] for x in seen])
    assert chosen == pytest.approx(np.take_along_axis(want, following[..., None], 2)[..., 0], abs=1e-4)
    assert within == pytest.approx(np.log(np.exp(want) @ group), abs=1e-4)


def test_slopes_equal_small_steps_of_the_plain_formula(exact_weights):
    random = np.random.default_rng(6)
    windows = random.integers(0, 3 * FREQUENT, (50, WINDOW + 1)).astype(np.int8)
    windows[7, :5] = windows[40, 11:] = -1

    def loss(w):
        found = [plain_attention(w, np.maximum(x[:-1], 0))[p, x[p + 1]] for x in windows for p in range(WINDOW) if min(x[p], x[p + 1]) >= 0]
        return -np.mean(found)

    for name, slope in gradients(single(exact_weights), windows).items():
        step = random.normal(size=slope.shape) * 1e-4
        up, down = (loss(exact_weights | {name: exact_weights[name] + x}) for x in (step, -step))
        assert (slope * step).sum() == pytest.approx((up - down) / 2, rel=1e-3, abs=1e-8), name


def test_a_score_does_not_depend_on_other_documents(spark, docs):
    # The last text has white space that parts its words for the tokenizer only.
    known = [r.text for r in docs.collect() if r.text][:30]
    rows = [(i, t) for i, t in enumerate(known)]
    held_out = next(i for i in range(1000, 9999) if is_held_out(i))
    score = lambda more: {r.doc_id: r.score for r in score_documents(spark.createDataFrame([*rows, (held_out, more)], "doc_id long, text string"), tokenizer_file()).collect()}
    plain, odd = score("a b"), score("a \xa0 \xa0 b")
    assert all(plain[i] == pytest.approx(odd[i], abs=1e-3) for i, _ in rows)


def test_empty_tables(no_docs):
    for result in (encode_documents(no_docs, tokenizer_file()), pack_documents(no_docs, tokenizer_file()), score_documents(no_docs, tokenizer_file())):
        assert result.count() == 0
