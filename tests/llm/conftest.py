import os

import pytest

#: Made-up documents with what real ones bring: nulls, blanks, copies, odd characters.
ODD_TEXTS = [
    None, "", " \t\n\x0b\f\r ", "one", "Tab\tand\nline", "no break space", "é É ß İ 漢字 😀😀",
    "a" * 5000, "the cat sat on the mat " * 40, "the cat sat on the mat " * 40, "x=1;" * 300, "\x00\x1c\x1f odd \x85 controls",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i, text, "en" if i % 3 else None, None if i % 4 == 0 else f"s{i % 2}", 0, "kept", "row")
            for i, text in enumerate(ODD_TEXTS)]
    rows.append(rows[-1])
    # The last columns bear names that operators may use themselves.
    schema = "doc_id long, text string, lang string, source string, n_chars long, size string, target string"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
