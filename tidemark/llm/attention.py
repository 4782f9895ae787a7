"""A small causal self-attention model in numpy.

It predicts the class of the next subword from the classes before it. Long sequences are read in
windows that overlap by half. Each window scores its second half, so every subword is scored once and
sees at least half a window of what comes before it.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WINDOW = 16
STRIDE = WINDOW // 2
WIDTH = 16
HIDDEN = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)
BATCH = 128
#: Places whose classes are weighed at once: so few that the numbers stay in a core's own cache.
ROWS = 512
LOG2_E = np.float32(np.log2(np.e))


def initial_weights(classes: int) -> dict[str, np.ndarray]:
    random = np.random.default_rng(5)
    shapes = {"embed": (classes, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "mix": (WIDTH, WIDTH), "out": (WIDTH, classes), "bias": (classes,)}
    return {n: (random.normal(size=s) * (0 if n == "bias" else 0.25)).astype(np.float32) for n, s in shapes.items()}


def merged(w: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """What turns a place into its query for other places, and the places that it attends to into what they add to it."""
    return w["query"] @ w["key"].T / np.sqrt(np.float32(WIDTH)), w["value"] @ w["mix"]


class Predictor:
    """Foretells what follows the STRIDE last places of windows, with fixed weights.

    group: 1 for each class in it, else 0.
    """

    def __init__(self, w: dict[str, np.ndarray], group: np.ndarray):
        asks, self.adds = merged(w)
        # What a place gives depends on its class and position only: there are few of those, so each is worked out once.
        self.places = (w["embed"] + w["place"][:, None]).reshape(-1, WIDTH)
        self.queries = self.places @ asks
        self.out, self.bias = w["out"] * LOG2_E, w["bias"] * LOG2_E
        self.sums = np.exp(w["bias"])[:, None] * np.column_stack([np.ones_like(group), group])

    def log_probabilities(self, seen: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of what follows each window's STRIDE last places, and of the group there.

        seen: (windows, WINDOW) classes. following: (windows, STRIDE) classes.
        """
        at, following = seen + np.arange(WINDOW) * len(self.bias), following.ravel()
        h = np.take(self.places, at, axis=0)
        # Many small products are much faster with a turned copy than with a turned view on their right.
        attention = np.take(self.queries, at[:, STRIDE:], axis=0) @ h.transpose(0, 2, 1).copy()
        np.minimum(attention, 60, out=attention)
        attention += HIDDEN[STRIDE:]
        np.exp(attention, out=attention)
        z = (attention @ h).reshape(-1, WIDTH) @ self.adds
        z /= (attention.reshape(-1, WINDOW) @ np.ones(WINDOW, np.float32))[:, None]
        z += h[:, STRIDE:].reshape(-1, WIDTH)
        chosen, sums = np.empty(len(z), np.float32), np.empty((len(z), 2), np.float32)
        for a in range(0, len(z), ROWS):
            part = slice(a, a + ROWS)
            powers = exponents(z[part], self.out)
            chosen[part] = powers[np.arange(len(powers)), following[part]]
            np.matmul(np.exp2(powers, out=powers), self.sums, out=sums[part])
        total, within = np.log2(np.maximum(sums, 1e-30)).T
        chosen += self.bias[following]
        return tuple((x - total).reshape(-1, STRIDE) / LOG2_E for x in (chosen, within))


def exponents(z: np.ndarray, out: np.ndarray) -> np.ndarray:
    """z @ out, bounded so that sums of powers stay finite. The result is valid until the next call."""
    # The largest array is written in place again and again; new memory for it would cost more than the product.
    result = np.matmul(z, out, out=scratch(out.shape[1])[: len(z)])
    return np.minimum(result, 60 * LOG2_E, out=result) if result.max() > 60 * LOG2_E else result


@lru_cache(4)
def scratch(columns: int) -> np.ndarray:
    return np.empty((ROWS, columns), np.float32)


def gradients(w: dict[str, np.ndarray], windows: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the mean loss over all places of some windows, each of which foretells the next place.

    windows: (windows, WINDOW + 1) classes. Places outside a text are -1: they are read as class 0, and foretell nothing.
    """
    read, following = np.maximum(windows[:, :-1], 0), windows[:, 1:].ravel().astype(np.intp)
    real = (windows[:, :-1].ravel() >= 0) & (following >= 0)
    flat = lambda x: x.reshape(read.size, -1)
    asks, adds = merged(w)
    h = np.take(w["embed"], read, axis=0)
    h += w["place"]
    # Many small products are much faster with a turned copy than with a turned view on their right.
    turned = h.transpose(0, 2, 1).copy()
    queries = (flat(h) @ asks).reshape(h.shape)
    attention = queries @ turned
    np.clip(attention, -60, 60, out=attention)
    attention += HIDDEN
    np.exp(attention, out=attention)
    attention /= (flat(attention) @ np.ones(WINDOW, np.float32)).reshape(*read.shape, 1)
    context = flat(attention @ h)
    z = context @ adds
    z += flat(h)
    # exp(x + bias) = exp(x) * exp(bias): the second factor is left to the narrow arrays, which saves passes over the widest one.
    out, lift = w["out"] * LOG2_E, np.exp(w["bias"])
    back, lifted = (w["out"] * lift).T.copy(), lift[following]
    share = real / np.float32(max(np.count_nonzero(real), 1))
    # Places that foretell nothing have no share, so any class will do for them.
    starts, following = np.arange(ROWS) * len(lift), np.maximum(following, 0)
    dz, d_out, d_bias = np.empty_like(z), np.zeros_like(out), np.zeros_like(lift)
    for a in range(0, len(z), ROWS):
        part = slice(a, a + ROWS)
        error = exponents(z[part], out)
        np.exp2(error, out=error)
        total = np.maximum(error @ lift, 1e-30)
        error.ravel()[starts[: len(error)] + following[part]] -= total / lifted[part]
        share[part] /= total
        np.matmul(error, back, out=dz[part])
        d_out += (z[part] * share[part, None]).T @ error
        d_bias += share[part] @ error
    dz *= share[:, None]
    d_context = dz @ adds.T
    d_scores = d_context.reshape(h.shape) @ turned
    d_scores -= ((d_context * context) @ np.ones(WIDTH, np.float32)).reshape(*read.shape, 1)
    d_scores *= attention
    d_queries = flat(d_scores @ h)
    dh = d_queries @ asks.T
    dh += dz
    dh += flat(d_scores.transpose(0, 2, 1) @ queries)
    dh += flat(attention.transpose(0, 2, 1) @ d_context.reshape(h.shape))
    d_asks, d_adds = product_of_rows(flat(h), d_queries) / np.sqrt(np.float32(WIDTH)), product_of_rows(context, dz)
    embed, counts = np.zeros_like(w["embed"]), np.bincount(read.ravel(), minlength=len(w["embed"]))
    embed[counts > 0] = np.add.reduceat(np.take(dh, np.argsort(read, axis=None, kind="stable"), axis=0), (np.cumsum(counts) - counts)[counts > 0])
    return {
        "embed": embed, "place": (np.ones(len(h), np.float32) @ dh.reshape(len(h), -1)).reshape(WINDOW, WIDTH),
        "query": d_asks @ w["key"], "key": d_asks.T @ w["query"], "value": d_adds @ w["mix"].T, "mix": w["value"].T @ d_adds,
        "out": d_out * lift, "bias": d_bias * lift,
    }


def product_of_rows(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """x.T @ y, a part of the many rows at a time."""
    return sum(x[a : a + ROWS].T @ y[a : a + ROWS] for a in range(0, len(x), ROWS))


def fit(w: dict[str, np.ndarray], windows: np.ndarray, least_steps: int, rate: float) -> dict[str, np.ndarray]:
    """Adam steps over all of the (windows, WINDOW + 1) classes, again from the start while there are too few."""
    # One vector of all weights: each step then updates a single array.
    flat = np.concatenate([x.ravel() for x in w.values()])
    parts = np.split(flat, np.cumsum([x.size for x in w.values()])[:-1])
    w = {n: part.reshape(x.shape) for (n, x), part in zip(w.items(), parts)}
    mean, square = np.zeros_like(flat), np.zeros_like(flat)
    random = np.random.default_rng(9)
    steps = max(least_steps, -(-len(windows) // BATCH))
    order = np.concatenate([random.permutation(len(windows)) for _ in range(-(-steps * BATCH // len(windows)))])
    for step in range(steps):
        slopes = gradients(w, windows[order[step * BATCH : (step + 1) * BATCH]])
        slope = np.concatenate([slopes[n].ravel() for n in w])
        mean += np.float32(0.1) * (slope - mean)
        square += np.float32(0.01) * (slope**2 - square)
        fair = mean / np.float32(1 - 0.9 ** (step + 1)) / (np.sqrt(square / np.float32(1 - 0.99 ** (step + 1))) + np.float32(1e-8))
        flat -= np.float32(rate * (1 - 0.9 * step / steps)) * fair
    return w
