"""Small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, count int, key string, first string, line string"


def odd_documents() -> list[tuple]:
    """Nulls, empty, blank and very long texts, repeated rows and lines, and columns whose
    names the operators might use themselves."""
    r = random.Random(5)
    words = ["river", "Stone", "light", "of", "the", "and", "house", "née", "STRASSE", "wind", "42", "a"]
    line = lambda: " ".join(r.choice(words) for _ in range(r.randrange(1, 14)))
    texts = ["\n".join(line() for _ in range(r.randrange(1, 6))) for _ in range(60)]
    texts += [None, "", "", " \t\n ", "\n\n", "one", "one two", texts[3], texts[3], texts[3] + " more",
              "Shared line of the site\nown words here", " shared LINE of the site\x0b\nother words here",
              "Shared line of the site\nShared line of the site", "river wind\x1cstone <|endoftext|> it's",
              " ".join(line() for _ in range(3000)), "\n".join(line() for _ in range(400))]
    rows = [(i, t, r.choice(["en", "de", None]), r.choice(["a", "a", "a", "b", None]), None if t is None else len(t))
            for i, t in enumerate(texts)]
    rows += [rows[10], rows[10], (None, texts[3], None, None, None), (None, None, None, None, None)]
    return [(*row, 7, "k", None, "l") for row in rows]
