"""What the text operators hold in memory, and for how long."""

import os

from spawnlens.llm import bpe, exact_dedup


def test_exact_copies_leave_no_store_open(spark):
    """An open store of the stream's state holds a lock file, and memory of the executor."""
    docs = spark.createDataFrame([(i, f"text {i % 7}") for i in range(40)], "doc_id long, text string")
    exact_dedup.exact_duplicates(docs)
    opened = f"/proc/{spark.sparkContext._gateway.proc.pid}/fd"
    files = [os.readlink(f"{opened}/{fd}") for fd in os.listdir(opened) if os.path.islink(f"{opened}/{fd}")]
    assert any(name.endswith(".jar") for name in files)
    assert not [name for name in files if name.endswith("/LOCK")]


def test_tokenizer_gets_few_texts_at_a_time(monkeypatch):
    """The tokenizer's own results are large, so those of all new words of a slice don't exist at once."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = bpe.ChunkEncoder(file.read(), {})
    texts = [f" word{i}" for i in range(5_001)]
    expected = [encoder.encode([text])[0] for text in texts]
    sizes = []

    class Watched:
        def encode_batch_fast(self, part, tokenizer=encoder.tokenizer, **options):
            sizes.append(len(part))
            return tokenizer.encode_batch_fast(part, **options)

    monkeypatch.setattr(encoder, "tokenizer", Watched())
    assert encoder.encode(texts) == expected
    assert sum(sizes) == len(texts) and max(sizes) <= 2_000
