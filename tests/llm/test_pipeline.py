import os

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import random_text, write_corpus
from tests.support import assert_same_rows
from tickloom.llm.queries import VOCABULARY_FILE, read_corpus


def test_pipeline_applies_all_stages_and_preserves_clean_texts(spark, tmp_path):
    # The low-quality texts, benchmark item and password are synthetic test data.
    benchmark_text, texts = random_text(999, 30), {
        i: random_text(i, 120, 400) for i in range(40)
    }
    expected_texts = dict(texts)
    texts |= {i: random_text(i, 60).upper().replace(" ", "!! ") for i in range(40, 60)}
    texts |= {60: texts[0], 61: f"{texts[1]} more"}
    texts[2], expected_texts[2] = f"{texts[2]} {benchmark_text} end", f"{texts[2]} end"
    texts[3], expected_texts[3] = (
        f"{texts[3]} password=abcd1234",
        f"{texts[3]} password=[REDACTED]",
    )
    folder = write_corpus(
        tmp_path,
        documents=[(i, text, "en", "web", len(text)) for i, text in texts.items()],
        labels=[(i, int(i < 40), 0) for i in range(10, 55)],
        benchmark=[(1, benchmark_text)],
    )
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    expected = [
        (i, reference_tokenizer.encode(text).ids) for i, text in expected_texts.items()
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, folder).select("doc_id", "ids"), expected
    )

    for stage in (corpus_pipeline.decontaminate, corpus_pipeline.redact):
        output_rows = stage(spark, read_corpus(spark, folder), folder).collect()
        assert all(row.n_chars == len(row.text) for row in output_rows)
        assert sum(row.text != texts[row.doc_id] for row in output_rows) == 1
