"""A small causal self-attention model in numpy.

Texts come as sequences of positions.  A position shows the model two symbols
and asks for the class of what comes next.  Sequences are cut into blocks of
``BLOCK`` positions.  The positions of a block look back at themselves and at
the whole block before, so windows of two blocks overlap by one, and each
position is scored once.  A block of start symbols stands before each text, so
no text sees another.
"""

from __future__ import annotations

import numpy as np

BLOCK = 16
WIDTH, HIDDEN = 16, 32
#: Symbol that stands before the first position of a text and after the last.
EDGE = 0

Params = dict[str, np.ndarray]


def new_params(symbols: int, class_shares: np.ndarray, seed: int) -> Params:
    """Random parameters of a model that at first expects every class by its share."""
    classes = len(class_shares)
    draw = np.random.default_rng(seed)
    shapes = {"embed": (symbols, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
              "near": (WIDTH, HIDDEN), "far": (WIDTH, HIDDEN)}
    made = {k: (draw.standard_normal(s) / np.sqrt(s[0] if k != "embed" else 4)).astype(np.float32)
            for k, s in shapes.items()}
    return made | {"distance": np.zeros((BLOCK, 2 * BLOCK), np.float32), "base": np.zeros(HIDDEN, np.float32),
                   "out": np.zeros((HIDDEN, classes), np.float32), "bias": np.log(class_shares).astype(np.float32)}


#: Keys after the query are hidden: row i of a block is position BLOCK + i of its window.
FUTURE = np.where(np.arange(2 * BLOCK) > np.arange(BLOCK)[:, None] + BLOCK, np.float32(-1e9), np.float32(0))


def blocks_of(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """Where each position of sequences of the given lengths goes in the row
    of blocks, and the size of that row."""
    room = BLOCK + -(-lengths // BLOCK) * BLOCK
    starts = np.cumsum(room) - room + BLOCK
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum()), int(room.sum())


def _forward(p: Params, seen: np.ndarray) -> tuple:
    """All steps from symbols (positions, 2) to unnormalised class chances of
    every block but the first."""
    x = p["embed"].take(seen[:, 0], axis=0)
    x += p["embed"].take(seen[:, 1], axis=0)
    n = len(x) // BLOCK
    q = (x[BLOCK:] @ (p["query"] / np.float32(np.sqrt(WIDTH)))).reshape(n - 1, BLOCK, WIDTH)
    keys, values = (_windows((x @ p[k]).reshape(n, BLOCK, WIDTH)) for k in ("key", "value"))
    look = q @ np.ascontiguousarray(keys.transpose(0, 2, 1))
    look += p["distance"] + FUTURE
    np.exp(np.minimum(look, 40, out=look), out=look)
    look /= (look.reshape(-1, 2 * BLOCK) @ np.ones((2 * BLOCK, 1), np.float32)).reshape(n - 1, BLOCK, 1)
    far = (look @ values).reshape(-1, WIDTH)
    hidden = x[BLOCK:] @ p["near"]
    hidden += far @ p["far"]
    hidden += p["base"]
    np.maximum(hidden, 0, out=hidden)
    chance = hidden @ p["out"]
    chance += p["bias"]
    np.exp(np.minimum(chance, 40, out=chance), out=chance)
    return x, q, keys, values, look, far, hidden, chance


def _windows(blocks: np.ndarray) -> np.ndarray:
    return np.concatenate([blocks[:-1], blocks[1:]], axis=1)


def class_scores(p: Params, seen: np.ndarray, wanted: np.ndarray, step: int = 64) -> np.ndarray:
    """Log10 probability of the ``wanted`` class at every position of a row of
    blocks; those of the first block are 0."""
    scores = np.zeros(len(seen), np.float32)
    for at in range(BLOCK, len(seen), step * BLOCK):
        end = min(at + step * BLOCK, len(seen))
        chance = _forward(p, seen[at - BLOCK:end])[-1]
        picked = np.take_along_axis(chance, wanted[at:end, None], axis=1)[:, 0]
        scores[at:end] = np.log10(picked / (chance @ np.ones(chance.shape[1], np.float32)))
    return scores


def gradients(p: Params, seen: np.ndarray, wanted: np.ndarray, real: np.ndarray) -> Params:
    """Gradient of the mean log loss over the ``real`` positions."""
    x, q, keys, values, look, far, hidden, chance = _forward(p, seen)
    weight = real[BLOCK:].astype(np.float32) / max(1, int(real[BLOCK:].sum()))
    chance *= (weight / (chance @ np.ones(chance.shape[1], np.float32)))[:, None]
    chance[np.arange(len(chance)), wanted[BLOCK:]] -= weight
    d_hidden = chance @ p["out"].T
    d_hidden *= hidden > 0
    d_far = (d_hidden @ p["far"].T).reshape(q.shape)
    d_look = d_far @ np.ascontiguousarray(values.transpose(0, 2, 1))
    d_look -= ((d_look * look).reshape(-1, 2 * BLOCK) @ np.ones(2 * BLOCK, np.float32)).reshape(-1, BLOCK, 1)
    d_look *= look
    turned = np.ascontiguousarray(look.transpose(0, 2, 1))
    d_value = _folded(turned @ d_far)
    d_key = _folded(np.ascontiguousarray(d_look.transpose(0, 2, 1)) @ q)
    scale = np.float32(1 / np.sqrt(WIDTH))
    d_query = (d_look @ keys).reshape(-1, WIDTH) * scale
    dx = d_key @ p["key"].T + d_value @ p["value"].T
    dx[BLOCK:] += d_hidden @ p["near"].T + d_query @ p["query"].T
    embed = np.zeros_like(p["embed"])
    for column in seen.T:
        order = np.argsort(column, kind="stable")
        symbols = column[order]
        first = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        embed[symbols[first]] += np.add.reduceat(dx.take(order, axis=0), first, axis=0)
    return {"embed": embed, "query": x[BLOCK:].T @ d_query, "key": x.T @ d_key, "value": x.T @ d_value,
            "near": x[BLOCK:].T @ d_hidden, "far": far.T @ d_hidden, "out": hidden.T @ chance,
            "distance": d_look.sum(axis=0), "base": d_hidden.sum(axis=0), "bias": chance.sum(axis=0)}


def _folded(windows: np.ndarray) -> np.ndarray:
    """Sum over the two windows in which a block takes part."""
    out = np.zeros((len(windows) + 1, BLOCK, windows.shape[2]), np.float32)
    out[:-1] += windows[:, :BLOCK]
    out[1:] += windows[:, BLOCK:]
    return out.reshape(-1, windows.shape[2])


def trained(p: Params, seen: np.ndarray, wanted: np.ndarray, real: np.ndarray, rate: float, step: int = 64) -> Params:
    """The parameters after one pass over a row of blocks with Adam."""
    flat = np.concatenate([v.ravel() for v in p.values()])  # all parameters move in one go
    cuts = np.cumsum([v.size for v in p.values()])[:-1]
    p = {k: part.reshape(v.shape) for (k, v), part in zip(p.items(), np.split(flat, cuts))}
    mean, square = np.zeros_like(flat), np.zeros_like(flat)
    for turn, at in enumerate(range(BLOCK, len(seen), step * BLOCK), 1):
        part = slice(at - BLOCK, min(at + step * BLOCK, len(seen)))
        pace = rate * np.sqrt(1 - 0.99 ** turn) / (1 - 0.9 ** turn)
        found = gradients(p, seen[part], wanted[part], real[part])
        g = np.concatenate([found[k].ravel() for k in p])
        mean += np.float32(0.1) * (g - mean)
        square += np.float32(0.01) * (g * g - square)
        flat -= np.float32(pace) * mean / (np.sqrt(square) + np.float32(1e-7))
    return p
