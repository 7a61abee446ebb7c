"""Rule-based quality filter that runs its rules as a short-circuit cascade."""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import fold
from shoplens.session import ship_code

SYMBOLS = "#*$%&|<>"
WINDOW = 5


class Page:
    """One text with the parts that rules look at."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.raw = self.text.encode()
        self.words = self.raw.split()  # parts at ASCII white space only
        self.symbols = sum(map(self.text.count, SYMBOLS))
        self.word_chars = len(self.text) - sum(map(self.text.count, " \t\n\v\f\r"))

    def repeated_lines(self) -> int:
        lines = [x for x in self.raw.split(b"\n") if x and not x.isspace()]
        return len(lines) - len(set(lines))

    def repeated_words(self) -> int:
        """Words inside windows of five words that occur twice or more."""
        words = self.words
        windows = list(zip(*(words[i:] for i in range(WINDOW))))
        if len(set(windows)) == len(windows):
            return 0
        seen, total, end = Counter(windows), 0, 0
        for at, window in enumerate(windows):
            if seen[window] > 1:
                total += at + WINDOW - max(at, end)
                end = at + WINDOW
        return total


#: Rules that reject a text, each with the words that a report shows.
RULES: dict[str, Callable[[Page], bool]] = {
    # over one symbol to ten words
    "symbols": lambda p: 10 * p.symbols > len(p.words),
    # mean word length outside 2 to 15 characters; scripts without spaces have long words and pass
    "word_length": lambda p: p.text.isascii() and not 2 <= p.word_chars / len(p.words) <= 15,
    # over half of the cased letters are capitals
    "capitals": lambda p: 2 * len(_CAPITALS.findall(p.text)) > len(_CASED.findall(p.text)),
    # over a third of the lines repeat an earlier one
    "repeated_lines": lambda p: 3 * p.repeated_lines() > p.text.count("\n") + 1,
    # one word makes up over a third of the text
    "one_word": lambda p: 3 * Counter(p.words).most_common(1)[0][1] > len(p.words),
    # over two fifths of the words repeat the word before them
    "stutter": lambda p: 5 * sum(a == b for a, b in zip(p.words, p.words[1:])) > 2 * len(p.words),
    # fewer than half of the words have a letter
    "letters": lambda p: 2 * len(_LETTERED.findall(p.text)) < len(p.words),
}
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-ÞА-ЯΑ-Ω]")
_CASED = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿА-яΑ-ω]")
_LETTERED = re.compile(r"[^\W\d_]\S*")


def order_rules(texts: list[str | None], rules: dict[str, Callable[[Page], bool]] = RULES) -> list[str]:
    """Names of the rules, those that reject most texts per second of their own time first."""
    pages = [p for p in map(Page, texts) if p.words]
    worth = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sum(map(rule, pages))
        worth[name] = (rejected + 0.5) / (time.perf_counter() - began + 1e-6)
    return sorted(rules, key=lambda name: -worth[name])


def apply_quality_rules(docs: DataFrame, sample_rows: int = 500, min_words: int = 10,
                        repeated_share: float = 0.2) -> DataFrame:
    """Measure every text and decide whether to keep it.

    Texts under ``min_words`` words, or with over ``repeated_share`` of their
    words in repeated five-word windows, fail at once.  The other rules run in
    the order that a sample of at most ``sample_rows`` documents suggests, and
    a text's first rejection ends its run; the order has no bearing on which
    texts are kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words
    (long), base_failed, kept (boolean) and rejected_by string (the rule that
    ended the run, ``base``, or null).  A null text counts as empty and fails.
    Repeated rows are each judged; other columns are ignored.
    """
    ship_code(docs.sparkSession)
    sample = docs.where(fold(F.col("doc_id"), 16) == 0).select("text").limit(sample_rows).collect()
    order = order_rules([r["text"] for r in sample])
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    kind = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in counts), ("base_failed", pa.bool_()),
                      ("kept", pa.bool_()), ("rejected_by", pa.string())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                page = Page(text.as_py())
                n, repeats = len(page.words), page.repeated_words()
                failed = n < min_words or repeats > repeated_share * n
                by = "base" if failed else next((x for x in order if RULES[x](page)), None)
                rows.append((doc_id, n, page.word_chars, page.symbols, page.repeated_lines(), repeats, failed,
                             by is None, by))
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kind.types)], schema=kind)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judge, "doc_id long, " + ", ".join(f"{c} long" for c in counts)
        + ", base_failed boolean, kept boolean, rejected_by string")
