"""The main text of web pages, block by block, with a recurrent labeller.

A page is cut into its blocks of text. Each block is described by the path of
tags, classes and ids above it and by its words, all hashed into one vector, and a
bidirectional LSTM reads the page's blocks in order and decides for each whether
it is part of the main text. It is trained here on pages whose markup tells the
answer (an ``article`` element, a ``nav`` element, a class named ``sidebar``); in
training some blocks lose their path, so that words and neighbours count too.

White space inside a block becomes one space, character references are decoded,
and blocks are joined by a line feed. A null or empty page has an empty text.
Repeated rows each get their own result.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from reelspark.llm.common import hashed_sample, read_table, slices

FIT_PAGES = 400
EPOCHS = 12
PATH_BUCKETS, WORD_BUCKETS, HIDDEN = 256, 64, 16
INPUTS = PATH_BUCKETS + WORD_BUCKETS + 3

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z][^>]*>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base col embed hr input link meta param source track".split())
# Elements that end an open one of the same group.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_MAIN = frozenset(("article", "main"))
_ASIDE = frozenset(
    "nav header footer aside form button menu dialog ad ads advert advertisement sponsored promo banner sidebar "
    "navigation navbar breadcrumb breadcrumbs cookie cookies consent notice alert popup modal newsletter subscribe "
    "comment comments disqus reply replies related share social toolbar widget complementary contentinfo".split())


def page_blocks(page: str | None) -> list[tuple[tuple[str, ...], str]]:
    """The blocks of a page in order, as (names on the path above, text)."""
    blocks, parts, stack, at = [], [], [], 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((tuple(name for _, names in stack for name in names), text))
        parts.clear()

    page = page or ""
    for found in _MARKUP.finditer(page):
        parts.append(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in _INLINE:
            continue
        end_block()
        if found[2]:
            if any(tag == open_tag for open_tag, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in _VOID:
            closed = _CLOSES.get(tag, set())
            if stack and (stack[-1][0] == "p" or stack[-1][0] in closed):
                stack.pop()
            names = [tag]
            if "=" in found[4]:
                names += re.findall(r"[a-z0-9]+", " ".join(a or b or c for a, b, c in _NAMES.findall(found[4])).lower())
            stack.append((tag, names))
    parts.append(page[at:])
    end_block()
    return blocks


def _silver_label(path: tuple[str, ...]) -> float:
    """1 or 0 where the markup tells whether a block is main text, else NaN."""
    if not _ASIDE.isdisjoint(path):
        return 0.0
    return 1.0 if not _MAIN.isdisjoint(path) else np.nan


def _block_vectors(blocks: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    out = np.zeros((len(blocks), INPUTS), np.float32)
    for row, (path, text) in zip(out, blocks):
        for name in path:
            row[zlib.crc32(name.encode()) % PATH_BUCKETS] = 1
        words = text.split()
        for word in words:
            row[PATH_BUCKETS + zlib.crc32(word.lower().encode()) % WORD_BUCKETS] += 1
        row[PATH_BUCKETS:PATH_BUCKETS + WORD_BUCKETS] /= len(words) ** 0.5 + 1
        row[-3:] = np.log1p(len(words)) / 4, text[-1] in ".!?…", "©" in text
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(x: np.ndarray, live: np.ndarray, weights: dict[str, np.ndarray], side: str):
    """States of one direction over (time, page, input), and what the way back needs."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    outside = x @ weights[side + "x"] + weights[side + "b"]
    states, kept = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)):
        gates = outside[t] + h @ weights[side + "h"]
        i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g, m = np.tanh(gates[:, 3 * HIDDEN:]), live[t][:, None]
        new = f * c + i * g
        kept.append((i, f, o, g, c, np.tanh(new), h, m))
        h, c = m * o * np.tanh(new), m * new
        states[t] = h
    return states, kept


def _lstm_gradients(x, kept, weights, side, d_states) -> dict[str, np.ndarray]:
    grads = {side + k: np.zeros_like(weights[side + k]) for k in "xhb"}
    dh = dc = np.zeros_like(d_states[0])
    for t in reversed(range(len(x))):
        i, f, o, g, before, tanh_c, h, m = kept[t]
        dh = (dh + d_states[t]) * m
        dc = dc * m + dh * o * (1 - tanh_c ** 2)
        d = np.concatenate((dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tanh_c * o * (1 - o),
                            dc * i * (1 - g ** 2)), 1)
        grads[side + "x"] += x[t].T @ d
        grads[side + "h"] += h.T @ d
        grads[side + "b"] += d.sum(0)
        dh, dc = d @ weights[side + "h"].T, dc * f
    return grads


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as (time, page, input), and where they have blocks."""
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    live = np.zeros(x.shape[:2], np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k], live[:len(page), k] = page, 1
    return x, live


def _forward(x: np.ndarray, live: np.ndarray, weights: dict[str, np.ndarray]):
    ahead, kept = _lstm(x, live, weights, "f")
    back, kept_back = _lstm(x[::-1], live[::-1], weights, "r")
    states = np.concatenate((ahead, back[::-1]), 2)
    return _sigmoid(states @ weights["out"] + weights["bias"]), states, kept, kept_back


def fit_labeller(pages: list[str | None], seed: int = 3) -> dict[str, np.ndarray]:
    """Train on the pages with at least one block that the markup labels."""
    rng = np.random.default_rng(seed)
    weights = {"out": rng.normal(0, 0.1, 2 * HIDDEN).astype(np.float32), "bias": np.zeros((), np.float32)}
    for side in "fr":
        weights |= {side + "x": rng.normal(0, 0.1, (INPUTS, 4 * HIDDEN)).astype(np.float32),
                    side + "h": rng.normal(0, 0.1, (HIDDEN, 4 * HIDDEN)).astype(np.float32),
                    side + "b": np.repeat([0, 1, 0, 0], HIDDEN).astype(np.float32)}
    rows = []
    for blocks in map(page_blocks, pages):
        labels = np.array([[_silver_label(path)] for path, _ in blocks], np.float32)
        if len(labels) and not np.isnan(labels).all():
            rows.append(np.concatenate((_block_vectors(blocks), labels), 1))
    first, second, step = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(3))
    n = 0
    for _ in range(EPOCHS if rows else 0):
        order = rng.permutation(len(rows))
        for batch in np.array_split(order, -(-len(rows) // 16)):
            x, live = _padded([rows[k] for k in batch])
            x, y = x[:, :, :-1], x[:, :, -1]
            x[:, :, :PATH_BUCKETS] *= rng.random(live.shape)[:, :, None] > 0.1
            p, states, kept, kept_back = _forward(x, live, weights)
            counted = live * ~np.isnan(y)
            d = np.where(counted > 0, p - np.nan_to_num(y), 0).astype(np.float32) / max(counted.sum(), 1)
            d_states = d[:, :, None] * weights["out"]
            grads = {"out": np.tensordot(d, states, 2), "bias": d.sum()}
            grads |= _lstm_gradients(x, kept, weights, "f", d_states[:, :, :HIDDEN])
            grads |= _lstm_gradients(x[::-1], kept_back, weights, "r", d_states[::-1, :, HIDDEN:])
            n += 1
            for k, g in grads.items():  # Adam
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                step[k] = 0.01 * (first[k] / (1 - 0.9 ** n)) / (np.sqrt(second[k] / (1 - 0.99 ** n)) + 1e-8)
                weights[k] = (weights[k] - step[k]).astype(np.float32)
    return weights


def label_pages(pages: list[str | None], weights: dict[str, np.ndarray]) -> list[str]:
    """The main text of each page."""
    blocks = [page_blocks(page) for page in pages]
    texts = [""] * len(pages)
    order = sorted((k for k in range(len(pages)) if blocks[k]), key=lambda k: len(blocks[k]))
    while order:
        # Pages of about the same length together, about 20,000 blocks at most.
        group = order[-max(1, 20_000 // len(blocks[order[-1]])):]
        del order[-len(group):]
        p = _forward(*_padded([_block_vectors(blocks[k]) for k in group]), weights)[0]
        for column, k in enumerate(group):
            texts[k] = "\n".join(text for (_, text), main in zip(blocks[k], p[:, column] > 0.5) if main)
    return texts


def extract_page_text(pages: DataFrame) -> DataFrame:
    """Per page (page_id, url, text, n_chars)."""
    sample = hashed_sample(pages.select("page_id", "html").filter("html is not null"), "page_id", "html",
                           FIT_PAGES).toPandas()
    weights = fit_labeller(sample["html"].tolist())

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches, "html"):
            yield batch[["page_id", "url"]].assign(text=label_pages(batch["html"].tolist(), weights))

    found = pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The main text of every page of the folder."""
    return extract_page_text(read_table(spark, table_dir, "pages"))
