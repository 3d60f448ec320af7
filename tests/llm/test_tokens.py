import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reqlake.llm.packing import SEQUENCE_LENGTH, along_curve, hilbert_numbers, pack_documents
from reqlake.llm.token_files import checksums, read_token_files, write_token_files
from reqlake.llm.tokens import TextEncoder, default_vocabulary
from reqlake.session import scratch_folder
from tests.llm.rows import ODD_TEXTS, documents, made_up_text

STRANGE = [
    "don't WE'LL 's'S ''s 12³½ ½a <|endoftext|> x<|startoftext|>y",
    "x <|endoftext|> y",
    "tab\tnew\nline\r\x0b\x0c end",
    "H̱ Å ́abc İstanbul ΑΣ. ΑΣ Ǆ ﬁ",
    "soft­hyphen non breaking next\u0085line ​zero",
    "日本語のテキスト 😀👍🏽 नमस्ते",
    "!!?? ...a,b;c%%% ***",
]


def expected_ids(texts, end_id):
    library = Tokenizer.from_file(default_vocabulary())
    return [library.encode(t or "", add_special_tokens=False).ids + [end_id] for t in texts]


def test_text_encoder_equals_the_library():
    texts = [*STRANGE, *ODD_TEXTS, *STRANGE]
    ids, offsets = TextEncoder(default_vocabulary()).encode(pa.array(texts), end_id=1)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == expected_ids(texts, 1)


def test_every_character_below_the_plain_limit():
    texts = [f"a{chr(i)}B {chr(i)}" for i in range(1, 0x180)]
    ids, offsets = TextEncoder(default_vocabulary()).encode(pa.array(texts), end_id=1)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == expected_ids(texts, 1)


def test_token_files_round_trip(spark):
    rng = np.random.default_rng(1)
    texts = [*ODD_TEXTS, *STRANGE, *(made_up_text(rng, 50) for _ in range(100))]
    ids = rng.permutation(len(texts)).tolist()
    folder = scratch_folder(spark, "token_files_test")
    write_token_files(documents(spark, texts, ids).repartition(5), folder)
    rows = sorted(read_token_files(spark, folder).collect())
    start = 0
    for row, want in zip(rows, expected_ids([texts[ids.index(i)] for i in range(len(ids))], 1), strict=True):
        assert (row.start, row.n_tokens, row.ids) == (start, len(want), want)
        start += len(want)
    sums = read_token_files(spark, folder).mapInArrow(
        checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
    for row, digest in zip(rows, sorted(sums.collect()), strict=True):
        assert digest.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())


def test_token_files_of_an_empty_table(spark):
    folder = scratch_folder(spark, "token_files_test")
    write_token_files(documents(spark, []), folder)
    assert read_token_files(spark, folder).collect() == []


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    numbers = hilbert_numbers(cells, bits=3)
    assert sorted(numbers) == list(range(512))
    path = cells[np.argsort(numbers)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_packed_pieces_hold_every_id_once(spark):
    rng = np.random.default_rng(2)
    texts = [*ODD_TEXTS, *(made_up_text(rng, n) for n in (20_000, *rng.integers(1, 900, 150)))]
    ids = [None, 3, 3, *range(10, 10 + len(texts) - 3)]
    pieces = pack_documents(documents(spark, texts, ids).repartition(6)).collect()

    want = sorted((-1 if i is None else i, e) for i, e in zip(ids, expected_ids(texts, 2)))
    got = {}
    for p in pieces:
        got.setdefault(p.doc_id, []).append(p)
    for doc_id, encoded in want:
        if doc_id not in (-1, 3):
            place = 0
            for p in sorted(got[doc_id], key=lambda p: p.start):
                part = np.array(encoded[place : place + p.length], "<u4").tobytes()
                assert (p.start, p.doc_tokens, p.ids_crc32) == (place, len(encoded), zlib.crc32(part))
                place += p.length
            assert place == len(encoded)
    assert len(got[3]) == 2

    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    lengths = []
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        lengths.append(end)
    assert sum(n != SEQUENCE_LENGTH for n in lengths) <= 1 and max(lengths) <= SEQUENCE_LENGTH
    assert sum(lengths) == sum(len(e) for _, e in want)


def test_packing_an_empty_table(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_ordering_takes_one_python_worker_per_task(spark):
    plan = along_curve(documents(spark, ODD_TEXTS))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
