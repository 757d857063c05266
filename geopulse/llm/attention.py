"""A small causal self-attention model over a limited set of codes, in numpy.

A text is a row of codes. It is read in overlapping windows: the first ``CONTEXT`` codes of a window
only serve as context, and the others are each predicted once, from the codes before them. A code is
predicted in two steps of equal size, its class and its place in the class, so the work grows with
the square root of the number of codes.
"""

from __future__ import annotations

import numpy as np

CONTEXT, STRIDE = 8, 24
WINDOW = CONTEXT + STRIDE
# True where a position to predict may look: at its own input, which is the code before it, and earlier ones.
SEEN = np.tril(np.ones((WINDOW, WINDOW), dtype=np.float32))[CONTEXT:]

Weights = dict[str, np.ndarray]


def new_weights(frequency: np.ndarray, width: int = 16, seed: int = 5) -> Weights:
    """Weights before training, with which codes are predicted by their ``frequency`` alone: a square
    table, class by class."""
    rng, fan = np.random.default_rng(seed), len(frequency)

    def drawn(*shape: int, scale: float) -> np.ndarray:
        return rng.standard_normal(shape) * scale

    weights = {
        "code": drawn(fan * fan + 1, width, scale=0.5), "position": drawn(WINDOW, width, scale=0.1),
        "query": drawn(width, width, scale=width**-0.5), "key": drawn(width, width, scale=width**-0.5),
        "value": drawn(width, width, scale=width**-0.5), "wide": drawn(width, 2 * width, scale=width**-0.5),
        "narrow": drawn(2 * width, width, scale=0.3 * width**-0.5),
        "class": drawn(width, fan, scale=0.02), "class_bias": np.log(frequency.sum(axis=1) / frequency.sum()),
        "place": drawn(fan, width, fan, scale=0.02), "place_bias": np.log(frequency / frequency.sum(axis=1, keepdims=True)),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def windows(codes: np.ndarray, size: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``inputs, targets, wanted, text`` from the codes of texts of the given sizes, one after the other:
    a row for each window, whether a target is one, and each row's text. ``start`` is the code before
    and after a text."""
    rows = -(-size // STRIDE)
    room = CONTEXT + 1 + rows * STRIDE
    text = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(size) - size, size)
    padded = np.full(room.sum() + 1, start, dtype=np.int32)
    begin = np.cumsum(room) - room
    padded[begin[text] + CONTEXT + 1 + place] = codes
    owner = np.repeat(np.arange(len(size)), rows)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(rows) - rows, rows)
    first = begin[owner] + number * STRIDE
    inputs = padded[first[:, None] + np.arange(WINDOW)]
    targets = padded[first[:, None] + np.arange(CONTEXT + 1, WINDOW + 1)]
    wanted = number[:, None] * STRIDE + np.arange(STRIDE) < size[owner][:, None]
    return inputs, np.where(wanted, targets, 0), wanted, owner


def by_class(classes: np.ndarray, fan: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that puts equal classes together, and for each class in use where it begins and ends."""
    order = np.argsort(classes.astype(np.uint8 if fan <= 256 else np.int32), kind="stable")
    cuts = np.searchsorted(classes[order], np.arange(fan + 1)).tolist()
    return order, [(c, a, b) for c, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]


def log_total(values: np.ndarray) -> np.ndarray:
    """By row the log of the sum of all exponentials. Changes ``values``."""
    most = 0
    if len(values) and (values.max() > 80 or values.min() < -80):
        most = values.max(axis=1)
        values -= most[:, None]
    return np.log(np.exp(values, out=values) @ np.ones(values.shape[1], dtype=values.dtype)) + most


class Scorer:
    """Log probabilities of codes under given weights. Products that depend on a code alone are
    computed once, and results go to arrays that are used again."""

    def __init__(self, weights: Weights, rows: int = 256):
        w, self.rows = weights, rows
        self.weights, self.fan = w, len(w["class_bias"])
        width = w["code"].shape[1]
        self.tables = {n: w["code"] @ w[n] for n in ("query", "key", "value")} | {"code": w["code"]}
        self.places = {n: w["position"] @ w[n] for n in ("query", "key", "value")} | {"code": w["position"]}
        for tables in (self.tables, self.places):
            tables["query"] = tables["query"] * np.float32(width**-0.5)
        many = rows * STRIDE
        empty = lambda *shape: np.empty(shape, dtype=np.float32)
        self.key, self.value = empty(rows, WINDOW, width), empty(rows, WINDOW, width)
        self.query, self.own, self.found = (empty(rows, STRIDE, width) for _ in range(3))
        self.share = empty(rows, STRIDE, WINDOW)
        self.wide, self.narrow, self.sorted = empty(many, 2 * width), empty(many, width), empty(many, width)
        self.classes, self.inside = empty(many, self.fan), empty(many, self.fan)

    def of(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural logs of the probability of each target, for any number of windows."""
        return np.concatenate([np.zeros((0, STRIDE), np.float32), *(
            self.part(inputs[i : i + self.rows], targets[i : i + self.rows]) for i in range(0, len(inputs), self.rows))])

    def part(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        n, w = len(inputs), self.weights
        own = np.ascontiguousarray(inputs[:, CONTEXT:])

        def looked_up(name: str, codes: np.ndarray, out: np.ndarray) -> np.ndarray:
            np.take(self.tables[name], codes, axis=0, out=out[:n], mode="clip")
            out[:n] += self.places[name][WINDOW - codes.shape[1] :]
            return out[:n]

        key, value = looked_up("key", inputs, self.key), looked_up("value", inputs, self.value)
        share = np.matmul(looked_up("query", own, self.query), key.transpose(0, 2, 1), out=self.share[:n])
        np.exp(np.clip(share, -60, 60, out=share), out=share)
        share *= SEEN
        found = np.matmul(share, value, out=self.found[:n])
        found /= (share @ np.ones(WINDOW, dtype=np.float32))[:, :, None]
        found += looked_up("code", own, self.own)
        state = found.reshape(n * STRIDE, -1)
        wide = np.matmul(state, w["wide"], out=self.wide[: len(state)])
        state += np.matmul(np.maximum(wide, 0, out=wide), w["narrow"], out=self.narrow[: len(state)])
        targets = targets.reshape(-1)
        order, groups = by_class(targets // self.fan, self.fan)
        targets = targets[order]
        state = np.take(state, order, axis=0, out=self.sorted[: len(order)], mode="clip")
        classes, inside = np.matmul(state, w["class"], out=self.classes[: len(order)]), self.inside[: len(order)]
        classes += w["class_bias"]
        for c, a, b in groups:
            np.matmul(state[a:b], w["place"][c], out=inside[a:b])
            inside[a:b] += w["place_bias"][c]
        row = np.arange(len(order))
        log = classes[row, targets // self.fan] + inside[row, targets % self.fan]
        log -= log_total(classes) + log_total(inside)
        out = np.empty(len(order), dtype=np.float32)
        out[order] = log
        return out.reshape(n, STRIDE)


def gradients(w: Weights, inputs: np.ndarray, targets: np.ndarray, wanted: np.ndarray) -> Weights:
    """The slope of the mean negative log probability of the wanted targets along every weight."""
    width, fan = w["code"].shape[1], len(w["class_bias"])
    flat = lambda a: a.reshape(-1, a.shape[-1])
    x = w["code"][inputs] + w["position"]
    own = x[:, CONTEXT:]
    query, key, value = own @ w["query"] * np.float32(width**-0.5), x @ w["key"], x @ w["value"]
    share = np.exp(np.clip(query @ key.transpose(0, 2, 1), -60, 60)) * SEEN
    share /= share.sum(axis=-1, keepdims=True)
    seen = own + share @ value
    wide = np.maximum(seen @ w["wide"], 0)
    state, target = (seen + wide @ w["narrow"])[wanted], targets[wanted]
    out = {name: np.zeros_like(value) for name, value in w.items()}

    def missed(state: np.ndarray, weight: np.ndarray, bias: np.ndarray, right: np.ndarray) -> np.ndarray:
        """By code its probability, less 1 for the right one."""
        p = state @ weight + bias
        p = np.exp(p - p.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(p)), right] -= 1
        return p / np.float32(len(target))

    p = missed(state, w["class"], w["class_bias"], target // fan)
    out["class"], out["class_bias"], back = state.T @ p, p.sum(axis=0), p @ w["class"].T
    order, groups = by_class(target // fan, fan)
    for c, a, b in groups:
        rows = order[a:b]
        p = missed(state[rows], w["place"][c], w["place_bias"][c], target[rows] % fan)
        out["place"][c], out["place_bias"][c] = state[rows].T @ p, p.sum(axis=0)
        back[rows] += p @ w["place"][c].T
    d_state = np.zeros_like(seen)
    d_state[wanted] = back
    d_wide = (d_state @ w["narrow"].T) * (wide > 0)
    out["narrow"], out["wide"] = flat(wide).T @ flat(d_state), flat(seen).T @ flat(d_wide)
    d_seen = d_state + d_wide @ w["wide"].T
    d_value, d_share = share.transpose(0, 2, 1) @ d_seen, d_seen @ value.transpose(0, 2, 1)
    d_share = share * (d_share - (d_share * share).sum(axis=-1, keepdims=True))
    d_query, d_key = d_share @ key * np.float32(width**-0.5), d_share.transpose(0, 2, 1) @ query
    out["query"], out["key"], out["value"] = flat(own).T @ flat(d_query), flat(x).T @ flat(d_key), flat(x).T @ flat(d_value)
    d_x = d_key @ w["key"].T + d_value @ w["value"].T
    d_x[:, CONTEXT:] += d_seen + d_query @ w["query"].T
    out["position"] = d_x.sum(axis=0)
    np.add.at(out["code"], inputs, d_x)
    return out


def train(weights: Weights, inputs: np.ndarray, targets: np.ndarray, wanted: np.ndarray, rate: float = 0.05,
          batch: int = 128, least_steps: int = 400, most_passes: int = 8, seed: int = 3) -> Weights:
    """The weights after a pass over all windows in random order, by Adam with a falling rate. Where there
    are few windows, they are read again until ``least_steps`` are done,
    but at most ``most_passes`` times."""
    if not len(inputs):
        return weights
    rng = np.random.default_rng(seed)
    passes = max(1, -(-least_steps * batch // len(inputs)))
    order = np.concatenate([rng.permutation(len(inputs)) for _ in range(min(passes, most_passes))])
    steps = [order[i : i + batch] for i in range(0, len(order), batch)]
    count = len(steps)
    weights = {name: value.copy() for name, value in weights.items()}
    mean, square = ({name: np.zeros_like(value) for name, value in weights.items()} for _ in range(2))
    for step, rows in enumerate(steps, 1):
        now = rate * min(1, step / 50) * (1 - 0.95 * step / count)
        for name, slope in gradients(weights, inputs[rows], targets[rows], wanted[rows]).items():
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.02 * (slope * slope - square[name])
            weights[name] -= np.float32(now / (1 - 0.9**step)) * mean[name] / (np.sqrt(square[name] / (1 - 0.98**step)) + np.float32(1e-8))
    return weights
