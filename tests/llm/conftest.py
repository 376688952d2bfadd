import pytest


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts: null, empty, white space of every kind, marks of a vocabulary, very long words and repeated rows."""
    return [None, "", "   ", "one", "a  b", "  lead", "tail  ", "x \n  y", "it 's", "don't  STOP", " wide space \u0085 next", "<|endoftext|> a<|endoftext|>b", "x" * 9_000,
            "é " * 300, "b́ \x1c c\t d", "one", "salmon run 2024 " * 40, "12 34,56;78"]
