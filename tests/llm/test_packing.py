from collections import defaultdict

import numpy as np

from careplan.llm.packing import LETTERS, WordEncoder, even_windows, fill_windows, pack_documents
from careplan.llm.queries import tokenizer
from corpus import documents, prose

ODD = [None, "", " ", "Ünḯ ΣΑΣ. ΟΔΟΣ, İx", "a b c\x1cd\x85e\tf\r\ng", "don't we'LL", "<|endoftext|> x<|startoftext|>y < z",
       "emoji 🙂🙃 漢字", "́x ́", "Straße ǅ 123456"]


def test_ids_and_places_survive_the_packing(spark):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_str(tokenizer())
    texts = ODD + [" ".join(prose(i, 1 + i * 37 % 2500)) for i in range(150)] + ["\n".join(prose(1, 20_000))]
    rows = pack_documents(documents(spark, texts), tokenizer(), capacity=1024).collect()
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 1024
        pieces[r["doc_id"]].append((r["start"], r["doc_tokens"], ids))
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert sum((p[2] for p in sorted(pieces[i])), []) == ids
        assert {p[1] for p in pieces[i]} == {len(ids)}
    for held in windows.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 1024
    total = sum(r["length"] for r in rows)
    assert len(windows) * 1024 <= total * 1.02 + 1024


def test_differencing_evens_windows_out():
    lengths = np.random.default_rng(0).integers(1, 4096, 700)
    window = even_windows(lengths, 350)
    sums = np.bincount(window, weights=lengths, minlength=350)
    assert sums.sum() == lengths.sum() and len(window) == 700
    assert sums.max() < 1.1 * sums.mean()
    assert np.bincount(fill_windows(lengths, 4096), weights=lengths).max() <= 4096
    assert fill_windows(np.array([5]), 10).tolist() == [0]


def test_no_documents(spark):
    assert pack_documents(documents(spark, []), tokenizer()).count() == 0


def test_words_in_use_are_learnt_once_when_the_memory_is_renewed():
    encoder, learnt = WordEncoder(tokenizer(), most_words=60), []
    learn = encoder._learn
    encoder._learn = lambda words: (learnt.extend(words), learn(words))
    accents = [LETTERS[i:i + 5] + "." for i in range(0, len(LETTERS), 5)]
    for i in range(40):
        text = " ".join(["Été,", "été", "x1", *accents[i:i + 3], *(f"n{i}x{k}" for k in range(9))])
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids
    assert [learnt.count(w) for w in ("Été,", "été", "x1")] == [1, 1, 1]
