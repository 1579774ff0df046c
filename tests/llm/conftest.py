import pytest

# Made up for the tests: no text, number or key here is anyone's.
WORDS = "the harbour lamp keeps a slow green light over quiet water while small boats wait for morning wind".split()


def prose(seed, count):
    return " ".join(WORDS[(seed * 7 + i * i + i * seed) % len(WORDS)] for i in range(count))


@pytest.fixture(scope="session")
def documents(spark):
    """Texts of all lengths with the odd rows: NULLs, empty and blank texts, repeated rows, clashing extra columns."""
    texts = [prose(i, 1 + i * 13 % 97) for i in range(60)]
    texts += [None, "", " \n\t ", "word", prose(3, 9_000), prose(5, 40), prose(5, 40)]
    rows = [(i, text, f"s{i % 4}" if i % 9 else None, i, "x") for i, text in enumerate(texts)]
    rows += [rows[5], rows[5], (None, prose(2, 30), None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size bigint, tokens string").repartition(3)
