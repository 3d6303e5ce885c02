"""Main text of web pages by a recurrent network over the blocks of a page.

A page is cut into blocks of text. Each block is described by the tags, classes and ids on its path from the top of the page, its
words, its length and how much of it is links. A bidirectional LSTM reads all blocks of a page in order, so each is judged in the context of the whole
page, and decides for every block whether it belongs to the article.

The network learns from pages of the corpus whose markup says what is what. Their blocks are also set in other page layouts, with the class names
and elements that sites use for the same parts, so that it does not depend on one template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A formula and its parts.
MATH = frozenset(
    "math maction annotation annotation-xml menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle "
    "msub msubsup msup mtable mtd mtext mtr mlabeledtr munder munderover none semantics".split()
)
#: Elements that do not end a block.
INLINE = MATH | frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Inline elements that stand apart from the text before them.
APART = frozenset("br mspace mtd annotation annotation-xml".split())
SILENT = frozenset("script style noscript template title svg iframe object select textarea button option".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same group closes.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
ARTICLE = "article main content post entry story text body-text post-body entry-content article-body".split()
AROUND = (
    "nav menu navbar header masthead footer aside sidebar widget ad ads advert advertisement sponsored promo banner cookie consent notice alert popup modal "
    "form newsletter subscribe search login comments comment replies discussion respond related recommended share social breadcrumb pagination copyright"
).split()
_MARKS = {**{w: 1 for w in ARTICLE}, **{w: 0 for w in AROUND}}
PATHS, WORDS, NUMBERS, WIDTH, HIDDEN = 1024, 256, 4, 16, 16
#: The network is fitted on so many pages at most, drawn by a hash.
FIT_PAGES = 300
#: Blocks that are described, or steps that are read side by side, at once.
STEPS = 2048


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, tuple[str, ...]]] = []
        self.silent, self.parts, self.linked, self.in_link = 0, [], 0, False
        self.found: list[tuple[tuple[str, ...], str, float]] = []

    def flush(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.found.append((tuple(n for _, names in self.stack for n in names), text, min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag in APART:
                self.parts.append(" ")
            self.in_link = tag == "a" or self.in_link
            return
        self.flush()
        self.in_link = False
        while self.stack and self.stack[-1][0] in CLOSES.get(tag, {"p"}):
            self.stack.pop()
        if tag in SILENT:
            self.silent += 1
        if tag not in EMPTY:
            names = [n for k, v in attrs if k in ("class", "id", "role") and v for n in re.split(r"[\s_]+", v.lower()) if n]
            self.stack.append((tag, (tag, *names)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY or tag in INLINE:
            self.handle_starttag(tag, attrs)
        elif tag not in SILENT:  # a slash does not close such an element
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link = self.in_link and tag != "a"
            return
        self.flush()
        if any(t == tag for t, _ in self.stack):
            while True:
                gone = self.stack.pop()[0]
                self.silent -= gone in SILENT
                if gone == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) if self.in_link else 0


def page_blocks(html: str | None) -> list[tuple[tuple[str, ...], str, float]]:
    """Blocks of text in page order: names on the path, text with single spaces, and the part of it in links."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.found


def _mark(names: tuple[str, ...]) -> int | None:
    """1 if the innermost telling name on the path stands for an article, 0 for its surroundings, None without any."""
    for name in reversed(names):
        for word in (name, *name.split("-")):
            if word in _MARKS:
                return _MARKS[word]
    return None


def _redressed(blocks: list, labels: list[int], draw: np.random.Generator) -> tuple[list, list[int]]:
    """The blocks in the layout of another, invented site.

    Texts change places, so that only the layout tells what is what, and
    some surroundings move into the article."""
    pick = lambda *of: str(draw.choice(of))
    inner, outer = pick(*ARTICLE), ["html", "body", *([pick("wrap", "page", "container", "site", "grid")] if draw.random() < 0.5 else [])]
    box = [inner] if inner in ("article", "main") and draw.random() < 0.7 else [pick("div", "section"), pick(inner, f"{inner}-{pick(*ARTICLE)}", f"main-{inner}", f"{inner}-wrap")]
    order = [(1, n) if y else (0, n) for (n, _, _), y in zip(blocks, labels)]
    keep = int(draw.integers(1, len(order) + 1)) if draw.random() < 0.5 else len(order)
    order = [x for k, x in enumerate(order) if k < keep or not x[0]]
    for _ in range(1 + len(order) // 6):
        order.insert(int(draw.integers(0, len(order) + 1)), (0, ("div",)))
    out, marks, name, inside = [], [], pick(*AROUND), False
    for label, names in order:
        if draw.random() < 0.5:
            name, inside = pick(*AROUND), draw.random() < 0.5
        leaf = names[-1] if re.fullmatch(r"h\d|p|li|td|blockquote|pre", names[-1]) else pick("p", "div", "li")
        word = name if draw.random() < 0.5 else pick(f"{name}-box", f"site-{name}", f"{name}-inner")
        own = [name] if name in ("nav", "header", "footer", "aside", "form") and draw.random() < 0.7 else [pick("div", "section", "ul"), word]
        path = [*outer, *box, leaf] if label else [*outer, *(box if inside else []), *own, *([leaf] if draw.random() < 0.6 else [])]
        _, text, linked = blocks[int(draw.integers(len(blocks)))]
        out.append((tuple(path), text, linked))
        marks.append(label)
    return out, marks


def _described(blocks: list) -> tuple[np.ndarray, np.ndarray]:
    """Hashed names and words of each block as rows of shares, then its numbers."""
    x = np.zeros((len(blocks), PATHS + WORDS + NUMBERS), np.float32)
    for i, (names, text, linked) in enumerate(blocks):
        for depth, name in enumerate(reversed(names)):
            for part in {name, *name.split("-")}:
                x[i, crc32(part.encode()) % PATHS] += 0.9**depth
        words = [crc32(word) % WORDS for word in text.lower().encode().split()]
        x[i, PATHS : PATHS + WORDS] = np.bincount(words, minlength=WORDS) / len(words)
        x[i, -NUMBERS:] = np.log1p(len(text)) / 5, linked, text[-1] in ".!?\"'", "©" in text
    return x


class BlockLabeller:
    """A bidirectional LSTM with one output a block, in numpy. Weights are in ``w``."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        size = lambda *n: (draw.standard_normal(n) / np.sqrt(n[0])).astype(np.float32)
        self.w = {"embed": size(PATHS + WORDS + NUMBERS, WIDTH) * 8, "out": size(2 * HIDDEN + WIDTH, 1), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.w |= {f"x{way}": size(WIDTH, 4 * HIDDEN), f"h{way}": size(HIDDEN, 4 * HIDDEN), f"c{way}": np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)}

    def _run(self, e: np.ndarray, mask: np.ndarray, way: str, learn: bool) -> tuple[np.ndarray, list]:
        """Hidden states (time, page, HIDDEN), and what ``_back`` needs to ``learn``. Steps where ``mask`` is 0 leave the state as it is."""
        h = c = np.zeros((e.shape[1], HIDDEN), np.float32)
        out, kept = np.zeros((*e.shape[:2], HIDDEN), np.float32), []
        drive = e @ self.w[f"x{way}"] + self.w[f"c{way}"]
        for t in range(len(e)) if way == "f" else reversed(range(len(e))):
            z = drive[t] + h @ self.w[f"h{way}"]
            i, f, o = np.split(1 / (1 + np.exp(-z[:, : 3 * HIDDEN])), 3, axis=1)
            g, m = np.tanh(z[:, 3 * HIDDEN :]), mask[t][:, None]
            new = f * c + i * g
            if learn:
                kept.append((t, h, c, i, f, o, g, new, m))
            h, c = m * o * np.tanh(new) + (1 - m) * h, m * new + (1 - m) * c
            out[t] = h
        return out, kept

    def _back(self, e: np.ndarray, kept: list, d_out: np.ndarray, way: str, grad: dict) -> np.ndarray:
        d_e, dh, dc = np.zeros_like(e), np.zeros_like(d_out[0]), np.zeros_like(d_out[0])
        for t, h, c, i, f, o, g, new, m in reversed(kept):
            dh = dh + d_out[t]
            tanh = np.tanh(new)
            d_new = m * (dh * o * (1 - tanh**2) + dc)
            dz = np.concatenate([d_new * g * i * (1 - i), d_new * c * f * (1 - f), m * dh * tanh * o * (1 - o), d_new * i * (1 - g**2)], axis=1)
            grad[f"x{way}"] += e[t].T @ dz
            grad[f"h{way}"] += h.T @ dz
            grad[f"c{way}"] += dz.sum(0)
            d_e[t] = dz @ self.w[f"x{way}"].T
            dh, dc = dz @ self.w[f"h{way}"].T + (1 - m) * dh, d_new * f + (1 - m) * dc
        return d_e

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        longest = max(map(len, pages))
        x, mask = np.zeros((longest, len(pages), pages[0].shape[1]), np.float32), np.zeros((longest, len(pages)), np.float32)
        for k, page in enumerate(pages):
            x[: len(page), k], mask[: len(page), k] = page, 1
        return x, mask

    def _scores(self, e: np.ndarray, mask: np.ndarray, learn: bool = True) -> tuple[np.ndarray, np.ndarray, list, list]:
        (forward, kept_f), (backward, kept_b) = self._run(e, mask, "f", learn), self._run(e, mask, "b", learn)
        all_ = np.concatenate([forward, backward, e], axis=2)
        return 1 / (1 + np.exp(-(all_ @ self.w["out"] + self.w["bias"])[:, :, 0])), all_, kept_f, kept_b

    def _embedded(self, blocks: list) -> np.ndarray:
        """WIDTH numbers a block. Their long descriptions exist for ``STEPS`` blocks at a time."""
        return np.concatenate([np.tanh(_described(blocks[at : at + STEPS]) @ self.w["embed"]) for at in range(0, len(blocks), STEPS)])

    def predict(self, pages: list[list]) -> list[np.ndarray]:
        """Probability for every block of each page that it is part of the article. Each page has a block at least.

        Pages of like length are read side by side, as many as fit in ``STEPS`` steps with their padding, one at least."""
        order, out, at = sorted(range(len(pages)), key=lambda i: len(pages[i])), [np.empty(0)] * len(pages), 0
        while at < len(order):
            to = at + 1
            while to < len(order) and (to + 1 - at) * len(pages[order[to]]) <= STEPS:
                to += 1
            e, mask = self._padded([self._embedded(pages[i]) for i in order[at:to]])
            p = self._scores(e, mask, learn=False)[0]
            for k, i in enumerate(order[at:to]):
                out[i] = p[: len(pages[i]), k]
            at = to
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 8, rate: float = 0.01, batch: int = 24, seed: int = 4) -> BlockLabeller:
        """Adam on the cross entropy of all blocks, with names and words left out at random."""
        draw, step = np.random.default_rng(seed), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for _ in range(rounds):
            order = draw.permutation(len(pages))
            for at in range(0, len(order), batch):
                own = order[at : at + batch]
                x, mask = self._padded([pages[k] * (draw.random(pages[k].shape[1]) > 0.2) for k in own])
                y, _ = self._padded([labels[k][:, None].astype(np.float32) for k in own])
                e = np.tanh(x @ self.w["embed"])
                p, all_, kept_f, kept_b = self._scores(e, mask)
                grad = {k: np.zeros_like(v) for k, v in self.w.items()}
                d = ((p - y[:, :, 0]) * mask / mask.sum())[:, :, None]
                grad["out"], grad["bias"] = np.tensordot(all_, d, ((0, 1), (0, 1))), d.sum((0, 1))
                d_all = d * self.w["out"][:, 0]
                d_e = d_all[:, :, 2 * HIDDEN :] + self._back(e, kept_f, d_all[:, :, :HIDDEN], "f", grad) + self._back(e, kept_b, d_all[:, :, HIDDEN : 2 * HIDDEN], "b", grad)
                grad["embed"] = np.tensordot(x, d_e * (1 - e**2), ((0, 1), (0, 1)))
                step += 1
                for k, g in grad.items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    self.w[k] = self.w[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
        return self


def fit_labeller(pages: list[str], seed: int = 9) -> BlockLabeller | None:
    """A labeller fitted on pages whose markup marks their article, or None if no page does."""
    draw, rows, labels = np.random.default_rng(seed), [], []
    for html in pages:
        blocks = page_blocks(html)
        own = [_mark(names) or 0 for names, _, _ in blocks]
        if any(own):
            for version, marks in ((blocks, own), (blocks, own), *(_redressed(blocks, own, draw) for _ in range(4))):
                rows.append(_described(version))
                labels.append(np.array(marks))
    return BlockLabeller().fit(rows, labels) if rows else None


def _drawn(pages: DataFrame, n: int) -> list[str]:
    """``n`` distinct pages at most, those with the smallest hashes. Only hashes of the others are compared."""
    hashed = pages.filter("html is not null").select("html", F.xxhash64("html").alias("hash"))
    least = [r.hash for r in hashed.select("hash").distinct().orderBy("hash").limit(n).collect()]
    return [r.html for r in hashed.filter(F.col("hash").isin(least)).distinct().orderBy("hash", "html").limit(n).collect()]


def main_text(pages: DataFrame, fit_pages: int = FIT_PAGES) -> DataFrame:
    """The article of every page of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url`` and ``text``: the blocks labelled as article, in page order, joined by an empty line. White space in a block is one
    space. Null and empty pages, and those without an article, have an empty text. Repeated rows are all returned. If no page
    marks its article, blocks outside of elements known to surround articles are taken. The network is fitted on ``fit_pages`` distinct pages at most.
    """
    drawn = _drawn(pages, fit_pages)
    shared = pages.sparkSession.sparkContext.broadcast(fit_labeller(drawn))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for at in range(0, len(whole), 128):
                batch = whole.slice(at, 128)
                found = [page_blocks(html.as_py()) for html in batch.column("html")]
                texts = [""] * len(found)
                own = [i for i in range(len(found)) if found[i]]
                chosen = model.predict([found[i] for i in own]) if model else [np.array([_mark(n) != 0 for n, _, _ in found[i]]) for i in own]
                for i, p in zip(own, chosen):
                    texts[i] = "\n\n".join(text for (_, text, _), share in zip(found[i], p) if share >= 0.5)
                yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(read, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
