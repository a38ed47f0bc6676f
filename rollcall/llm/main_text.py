"""Main text of web pages by a recurrent block labeller.

A page is read as a sequence of text blocks.  Each block is described by the tags
around it and by its words, both hashed.  A bidirectional LSTM reads the whole sequence and
labels each block as main text or not, so a block is judged in the context of its page.

It learns from made-up page layouts and from a small sample of the pages themselves, as
far as their markup names an article.  Some pages hide their tag names during training, so
that the labeller also learns from words and order.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.shared import Memo

TAG_CELLS = 96
WORD_CELLS = 24
FEATURES = TAG_CELLS + WORD_CELLS + 3
HIDDEN = 12
EPOCHS = 12
SAMPLE_ROWS = 300
MADE_PAGES = 400
# Blocks read together, padded to the longest page of a batch.
BATCH_BLOCKS = 20_000

# Elements that do not end a block, that hold no text for readers, and that have no end tag.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
SILENT = frozenset("head title script style noscript template svg math iframe object select textarea".split())
# Elements that can stand in a head; any other one ends it, as its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in tag names, classes and ids that mark main text, and those that mark the rest of a page.
MAIN = frozenset("article main post content story entry".split())
OTHER = frozenset(
    "nav header footer aside form button menu sidebar ad ads advert banner promo sponsored cookie notice "
    "comment comments reply related share breadcrumb login newsletter dialog".split()
)
_NAME = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


def _cell(name: str, cells: int) -> int:
    return zlib.crc32(name.encode("utf-8", "surrogatepass")) % cells


class Blocks(HTMLParser):
    """Splits a page into blocks of (text, names of the elements around it, share of linked characters)."""

    def __init__(self, page: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.found: list[tuple[str, tuple[str, ...], float]] = []
        self.parts: list[str] = []
        self.linked, self.silent, self.links = 0, 0, 0
        self.feed(page)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            names = tuple(dict.fromkeys(name for _, around in self.open for name in around))
            self.found.append((text, names, min(self.linked / len(text), 1.0)))
        self.parts, self.linked = [], 0

    def in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self.in_head() and tag not in IN_HEAD):
            self.handle_endtag("head")
        if tag not in INLINE:
            self.end_block()
            if tag == "p" and any(t == "p" for t, _ in self.open):
                self.handle_endtag("p")
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        marks = [v or "" for k, v in attrs if k in ("class", "id", "role")]
        self.open.append((tag, (tag, *[w for v in marks for w in _NAME.findall(v.lower())])))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if any(t == tag for t, _ in self.open):
            while True:
                closed, _ = self.open.pop()
                self.silent -= closed in SILENT
                self.links -= closed == "a"
                if closed == tag:
                    break

    def handle_data(self, data: str) -> None:
        if self.in_head() and data.strip():
            self.handle_endtag("head")
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) * (self.links > 0)


def _features(blocks: list[tuple[str, tuple[str, ...], float]], tags: Memo, words: Memo) -> np.ndarray:
    """A row for each block: its elements, its words, its length and its share of links."""
    x = np.zeros((len(blocks), FEATURES), np.float32)
    for row, (text, names, linked) in zip(x, blocks, strict=True):
        row[[tags[n] for n in names]] = 1
        held = text.split(" ")
        row[TAG_CELLS : TAG_CELLS + WORD_CELLS] = np.bincount([words[w] for w in held], minlength=WORD_CELLS) / len(held)
        row[-3:] = np.log1p(len(held)) / 5, linked, text[-1] in ".!?"
    return x


def _memos() -> tuple[Memo, Memo]:
    return Memo(lambda n: _cell(n, TAG_CELLS)), Memo(lambda w: _cell(w.lower(), WORD_CELLS))


def _labels(blocks: list[tuple[str, tuple[str, ...], float]]) -> np.ndarray | None:
    """1 for blocks inside an element named like main text and in none named otherwise; None if no element is named so."""
    inside = np.array([bool(MAIN & set(names)) and not OTHER & set(names) for _, names, _ in blocks], np.float32)
    return inside if inside.any() else None


def _made_page(rng: np.random.Generator) -> str:
    """A made-up page for training: an article amid a random choice of other parts."""
    say = lambda a, b: " ".join("".join(rng.choice(list("aeiounrstlmd"), rng.integers(2, 9))) for _ in range(rng.integers(a, b)))
    link = lambda: f'<li><a href="/">{say(1, 4)}</a></li>'
    part = {
        "nav": lambda: f"<nav><ul>{''.join(link() for _ in range(rng.integers(2, 9)))}</ul></nav>",
        "header": lambda: f"<header><div>{say(2, 8)}</div></header>",
        "ad": lambda: f'<div class="{rng.choice(["ad", "advert", "banner", "promo", "sponsored"])}">{say(4, 20)}.</div>',
        "cookie": lambda: f'<div class="{rng.choice(["cookie", "notice"])}"><p>{say(6, 20)}.</p><button>{say(1, 3)}</button></div>',
        "aside": lambda: f'<aside class="sidebar"><h3>{say(1, 4)}</h3><ul>{"".join(link() for _ in range(rng.integers(2, 6)))}</ul></aside>',
        "form": lambda: f"<form><label>{say(1, 4)}</label><button>{say(1, 2)}</button></form>",
        "comments": lambda: f'<section class="comments">{"".join(f"<div class=comment><p>{say(4, 30)}.</p></div>" for _ in range(rng.integers(1, 5)))}</section>',
        "footer": lambda: f"<footer>{say(4, 20)}.</footer>",
    }
    shape = rng.choice(["article", "main", 'div class="content"', 'div class="post"'])
    body = "".join(f"<p>{say(3, 70)}.</p>" for _ in range(rng.integers(1, 12)))
    extra = [part[k]() for k in ("ad", "aside") if rng.random() < 0.15]
    main = f"<{shape}><h1>{say(2, 12)}</h1>{body}{''.join(extra)}</{shape.split()[0]}>"
    before = "".join(part[k]() for k in ("header", "nav", "cookie", "ad") if rng.random() < 0.5)
    after = "".join(part[k]() for k in ("comments", "aside", "form", "footer") if rng.random() < 0.5)
    return f"<html><body>{before}{main}{after}</body></html>"


class BlockLabeller:
    """A bidirectional LSTM with one output for each block, trained by Adam."""

    def __init__(self, seed: int = 2) -> None:
        rng = np.random.default_rng(seed)
        make = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        # For either direction: weights of input, state and bias for the gates input, forget, output and for the cell.
        self.weights = [make(FEATURES, 4 * HIDDEN), make(HIDDEN, 4 * HIDDEN), np.zeros(4 * HIDDEN, np.float32)]
        self.weights += [make(FEATURES, 4 * HIDDEN), make(HIDDEN, 4 * HIDDEN), np.zeros(4 * HIDDEN, np.float32)]
        self.weights += [make(2 * HIDDEN), np.zeros(1, np.float32)]
        self.weights[2][HIDDEN : 2 * HIDDEN] = self.weights[5][HIDDEN : 2 * HIDDEN] = 1

    @staticmethod
    def _sigmoid(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    def _read(self, x: np.ndarray, mask: np.ndarray, weights: list[np.ndarray], steps: list) -> np.ndarray:
        """States after each block; ``x`` is (blocks, pages, features).  Padding leaves the state as it is."""
        wx, wh, b = weights
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, inputs = np.zeros((*x.shape[:2], HIDDEN), np.float32), x @ wx + b
        for t in range(len(x)):
            gates = inputs[t] + h @ wh
            i, f, o = (self._sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            m = mask[t][:, None]
            new = f * c + i * g
            steps.append((i, f, o, g, h, c, new, m))
            h, c = np.where(m, o * np.tanh(new), h), np.where(m, new, c)
            states[t] = h
        return states

    def _unread(self, x: np.ndarray, slopes: np.ndarray, weights: list[np.ndarray], steps: list) -> list[np.ndarray]:
        """Slopes of the weights from the slopes of the states."""
        gates = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
        before = np.zeros((*x.shape[:2], HIDDEN), np.float32)
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t in range(len(x) - 1, -1, -1):
            i, f, o, g, h, c, new, m = steps[t]
            dh = dh + slopes[t]
            squashed = np.tanh(new)
            through = np.where(m, dc + dh * o * (1 - squashed**2), 0)
            gates[t] = np.concatenate(
                [through * g * i * (1 - i), through * c * f * (1 - f), np.where(m, dh * squashed * o * (1 - o), 0), through * i * (1 - g**2)], 1
            )
            before[t] = h
            dc = np.where(m, through * f, dc)
            dh = np.where(m, 0, dh) + gates[t] @ weights[1].T
        flat = gates.reshape(-1, 4 * HIDDEN)
        return [x.reshape(-1, FEATURES).T @ flat, before.reshape(-1, HIDDEN).T @ flat, flat.sum(0)]

    def _both(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, back = [], []
        states = [self._read(x, mask, self.weights[:3], ahead), self._read(x[::-1], mask[::-1], self.weights[3:6], back)[::-1]]
        states = np.concatenate(states, 2)
        return self._sigmoid(states @ self.weights[6] + self.weights[7]), states, ahead, back

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of main text for each block of each page."""
        x, mask = _padded(pages)
        scores = self._both(x, mask)[0]
        return [scores[: len(p), k] for k, p in enumerate(pages)]

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], seed: int = 4) -> BlockLabeller:
        rng = np.random.default_rng(seed)
        first, second, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(pages))
            for k in range(0, len(pages), 32):
                chosen = order[k : k + 32]
                x, mask = _padded([pages[j] for j in chosen])
                x[:, rng.random(len(chosen)) < 0.15, :TAG_CELLS] = 0
                y = _padded([labels[j][:, None] for j in chosen])[0][:, :, 0]
                p, states, ahead, back = self._both(x, mask)
                error = np.where(mask, p - y, 0).astype(np.float32) / mask.sum()
                slopes = error[:, :, None] * self.weights[6]
                gradient = self._unread(x, slopes[:, :, :HIDDEN], self.weights[:3], ahead)
                gradient += self._unread(x[::-1], slopes[::-1, :, HIDDEN:], self.weights[3:6], back)
                gradient += [np.einsum("tn,tnh->h", error, states), error.sum(keepdims=True).reshape(1)]
                step += 1
                for j, slope in enumerate(gradient):
                    first[j] = 0.9 * first[j] + 0.1 * slope
                    second[j] = 0.99 * second[j] + 0.01 * slope**2
                    self.weights[j] = self.weights[j] - 0.01 * (first[j] / (1 - 0.9**step)) / (np.sqrt(second[j] / (1 - 0.99**step)) + 1e-8)
        return self


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x = np.zeros((longest, len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros((longest, len(pages)), bool)
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, True
    return x, mask


def fit_labeller(pages: DataFrame, rows: int = SAMPLE_ROWS) -> BlockLabeller:
    """Train on made-up layouts and on at most ``rows`` pages, chosen by a hash of their urls."""
    sample = pages.select("html", F.xxhash64("url", "page_id").alias("h"), "page_id").where(F.length("html") < 50_000)
    own = [row["html"] for row in sample.orderBy("h", "page_id").limit(rows).collect()]
    rng, (tags, words) = np.random.default_rng(1), _memos()
    found = [Blocks(page).found for page in [*own, *[_made_page(rng) for _ in range(MADE_PAGES)]]]
    known = [(_features(blocks, tags, words), labels) for blocks in found if blocks and (labels := _labels(blocks)) is not None]
    return BlockLabeller().fit([x for x, _ in known], [y for _, y in known])


def _text_batches(batches: Iterator[pa.RecordBatch], model: BlockLabeller) -> Iterator[pa.RecordBatch]:
    tags, words = _memos()

    def labelled(rows: list[tuple]) -> pa.RecordBatch:
        # Pages of like length are read together, which keeps the padding small.
        order = sorted((k for k, row in enumerate(rows) if row[2]), key=lambda k: len(rows[k][2]))
        texts, begin = [""] * len(rows), 0
        while begin < len(order):
            end = begin + 1
            while end < len(order) and (end + 1 - begin) * len(rows[order[end]][2]) <= BATCH_BLOCKS:
                end += 1
            part = order[begin:end]
            for k, scores in zip(part, model.label([_features(rows[k][2], tags, words) for k in part]), strict=True):
                texts[k] = "\n".join(block[0] for block, p in zip(rows[k][2], scores, strict=True) if p >= 0.5)
            begin = end
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string()), pa.array(texts, pa.string())], ["page_id", "url", "text"]
        )

    for batch in batches:
        rows, held = [], 0
        for page_id, url, page in zip(*batch.columns, strict=True):
            blocks = Blocks(page.as_py() or "").found
            rows.append((page_id.as_py(), url.as_py(), blocks))
            held += len(blocks) + 1
            if held >= BATCH_BLOCKS:
                yield labelled(rows)
                rows, held = [], 0
        if rows:
            yield labelled(rows)


def main_text(pages: DataFrame, model: BlockLabeller | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages`` (page_id, url, html).

    Blocks of main text are joined by line feeds; white space inside a block becomes one space.
    A null or empty page, and one without main text, gives an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or fit_labeller(pages))
    texts = pages.select("page_id", "url", "html").mapInArrow(
        lambda batches: _text_batches(batches, shared.value), "page_id bigint, url string, text string"
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
