import pytest


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Invented documents with nulls, blanks, repeats, copies, a long text and clashing column names."""
    prose = "The river ran past the old mill and the men of the town went to it with their carts at dawn. "
    other = "In the hills above the lake a road led to the pass and from there down into the next valley of vines. "
    rows = [
        (1, prose * 3 + other, "b", 0.5), (2, prose * 3 + other, "b", 0.5), (2, prose * 3 + other, "b", 0.5),
        (3, None, None, None), (4, "", "a", 1.0), (5, " \t\n ", "a", 1.0), (None, other * 4, "c", 2.0),
        (7, "word", "a", 1.0), (8, "x" * 30000 + " " + "long tail " * 4000, "c", 1.0), (9, other + "mail a.b@c.example é +1 (555) 010-9999", "c", 3.0),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double")


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.limit(0)
