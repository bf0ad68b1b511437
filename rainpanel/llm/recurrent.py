"""A small gated recurrent language model in numpy with a class-factored output.

Texts are given as the symbols to predict and as the inputs that follow from them: a symbol can
stand for many words, each with an input of its own.

Symbols are numbered so that those of one class stand together.  The next symbol's probability
is that of its class times that of the symbol within it, so a step never touches all symbols.
Biases start at the logs of the counts: an untrained model is the unigram model.
"""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN = 24
CLASSES = 64
#: Steps that an error is carried back, and streams of texts trained on side by side.
WINDOW, STREAMS = 16, 256
RATE = 0.01
#: Windows joined into one for the last, longest texts.
MOST_WINDOWS = 16
#: Windows that learning from some texts should take at least; few texts go into fewer streams.
LEAST_WINDOWS = 200
#: Weights changed together, few enough to stay in a processor's cache.
AT_ONCE = 1 << 14


def classes_of(counts: np.ndarray) -> np.ndarray:
    """First symbol of each class, and the number of symbols; ``counts`` descend."""
    share = np.cumsum(np.sqrt(counts))
    label = np.minimum((share - np.sqrt(counts)) / share[-1] * CLASSES, CLASSES - 1).astype("i8")
    return np.append(np.flatnonzero(np.concatenate([[True], label[1:] != label[:-1]])), len(counts))


def initial(counts: np.ndarray, more_inputs: int = 0, seed: int = 11) -> dict[str, np.ndarray]:
    """Untrained weights for symbols with these descending counts, all above 0, and for
    ``more_inputs`` inputs numbered after them."""
    rng, starts = np.random.default_rng(seed), classes_of(counts)
    near = lambda *shape: (rng.standard_normal(shape) * 0.5 / np.sqrt(shape[-2])).astype("f4")
    own = np.add.reduceat(counts, starts[:-1])
    return {
        "embed": near(len(counts) + more_inputs, HIDDEN) * np.float32(np.sqrt(len(counts) + more_inputs)), "input": near(HIDDEN, 3 * HIDDEN),
        "gates": np.zeros(3 * HIDDEN, "f4"), "state": near(HIDDEN, 3 * HIDDEN),
        "to_class": np.zeros((HIDDEN, len(own)), "f4"), "class_bias": np.log(own).astype("f4"),
        "to_symbol": np.zeros((len(counts), HIDDEN), "f4"), "symbol_bias": np.log(counts).astype("f4"),
    }


def _gate_weights(weights: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What turns inputs and a state into the values that ``_step`` takes, and their biases."""
    signs = np.repeat(np.float32([-1, -1, 1]), HIDDEN)
    return weights["input"] * signs, np.ascontiguousarray((weights["state"] * signs).T), weights["gates"] * signs


def _step(gates: np.ndarray, new: np.ndarray, state: np.ndarray, carry: np.ndarray,
          carried: np.ndarray, after: np.ndarray) -> None:
    """Put the next state into ``after`` and what the old one brought to its gates into ``carried``.

    Each text has a column, so that every gate's values stand together.  ``gates`` and ``new`` come
    with what the input brings to them, the gates' with the sign changed, and leave with their values.
    """
    np.matmul(carry, state, out=carried)
    gates += carried[:2 * HIDDEN]
    np.exp(gates, out=gates)
    gates += 1
    np.reciprocal(gates, out=gates)
    new += gates[HIDDEN:] * carried[2 * HIDDEN:]
    np.tanh(new, out=new)
    np.subtract(state, new, out=after)
    after *= gates[:HIDDEN]
    after += new


def _choice(states: np.ndarray, table: np.ndarray, places: np.ndarray,
            grad: np.ndarray | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of one row of ``table`` after each state; with ``grad``, to which the table's
    gradient is added, also the states' gradient."""
    # A column for each state: the greatest of each is found much faster than along rows.
    columns, logits = np.arange(len(places)), table @ states.T
    logits -= logits.max(axis=0)
    found = logits[places, columns]
    np.exp(logits, out=logits)
    total = logits.sum(axis=0)
    found -= np.log(total)
    if grad is None:
        return found, None
    # States are divided by the totals, as they are fewer than the probabilities.
    logits[places, columns] -= total
    share = 1 / total[:, None]
    grad += logits @ (states * share)
    return found, (logits.T @ table) * share


def _outputs(states: np.ndarray, symbols: np.ndarray, starts: np.ndarray, weights: dict[str, np.ndarray],
             grads: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each symbol after its state; with ``grads``, also the states' gradient."""
    learns = grads is not None
    label = np.repeat(np.arange(len(starts) - 1, dtype="u2"), np.diff(starts))[symbols]
    order = np.argsort(label, kind="stable")
    # By class, so that the states of one stand together; a last column of ones takes the biases.
    label, within = label[order], symbols[order] - starts[label[order]]
    edges = np.append(0, np.cumsum(np.bincount(label, minlength=len(starts) - 1)))
    own_states = np.ones((len(order), HIDDEN + 1), "f4")
    own_states[:, :HIDDEN] = states[order]
    classes = np.vstack([weights["to_class"], weights["class_bias"]]).T
    table = np.column_stack([weights["to_symbol"], weights["symbol_bias"]])
    to_classes, to_table = (np.zeros_like(classes), np.zeros_like(table)) if learns else (None, None)
    found, back = _choice(own_states, classes, label, to_classes)
    for one in np.flatnonzero(np.diff(edges)).tolist():
        first, last, own = starts[one], starts[one + 1], slice(edges[one], edges[one + 1])
        if last - first == 1:
            continue
        more, wrong = _choice(own_states[own], table[first:last], within[own], to_table[first:last] if learns else None)
        found[own] += more
        if learns:
            back[own] += wrong
    result = np.empty_like(found)
    result[order] = found
    if not learns:
        return result, None
    grads["to_class"] += to_classes.T[:HIDDEN]
    grads["class_bias"] += to_classes[:, HIDDEN]
    grads["to_symbol"] += to_table[:, :HIDDEN]
    grads["symbol_bias"] += to_table[:, HIDDEN]
    to_states = np.empty((len(order), HIDDEN), "f4")
    to_states[order] = back[:, :HIDDEN]
    return result, to_states


def _by_length(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the texts by falling length, their starts and their lengths."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    return order, bounds[:-1][order], sizes[order]


def log_probabilities(symbols: np.ndarray, inputs: np.ndarray, bounds: np.ndarray, first: int, starts: np.ndarray,
                      weights: dict[str, np.ndarray]) -> np.ndarray:
    """Natural log-probability of each whole text; its state runs from start to end.

    ``symbols[bounds[i]:bounds[i + 1]]`` is text i, and the input ``first`` stands before every text.
    """
    order, begins, sizes = _by_length(symbols, bounds)
    enter, carry, biases = _gate_weights(weights)
    given = weights["embed"] @ enter + biases
    totals, state = np.zeros(len(order)), np.zeros((HIDDEN, len(order)), "f4")
    before = np.full(len(order), first)
    states, wanted, owners, held = [], [], [], 0
    longest = int(sizes[0]) if len(sizes) else 0
    for step, active in enumerate(np.searchsorted(-sizes, -np.arange(longest), "left").tolist()):
        brought, after = np.ascontiguousarray(given[before[:active]].T), np.empty((HIDDEN, active), "f4")
        _step(brought[:2 * HIDDEN], brought[2 * HIDDEN:], state[:, :active], carry, np.empty_like(brought), after)
        state = after
        places = begins[:active] + step
        before = inputs[places]
        states.append(state.T)
        wanted.append(symbols[places])
        owners.append(active)
        held += active
        if held > 50_000 or len(owners) == 2048 or step == longest - 1:
            found, _ = _outputs(np.concatenate(states), np.concatenate(wanted), starts, weights)
            text = np.concatenate([np.arange(n) for n in owners])
            totals += np.bincount(text, found, len(totals))
            states, wanted, owners, held = [], [], [], 0
    result = np.empty(len(order))
    result[order] = totals
    return result


def _streams(bounds: np.ndarray) -> np.ndarray:
    """Places of all symbols, dealt to streams of about equal length: a row for each stream, texts
    whole and one after another in it, and -1 after its last.  Longer streams come first."""
    sizes = np.diff(bounds)
    n = min(STREAMS, len(sizes), 1 + int(sizes.sum()) // (WINDOW * LEAST_WINDOWS))
    dealt: list[list[np.ndarray]] = [[] for _ in range(n)]
    shortest = [(0, i) for i in range(len(dealt))]
    for text in np.argsort(-sizes, kind="stable").tolist():
        length, one = shortest[0]
        heapq.heapreplace(shortest, (length + int(sizes[text]), one))
        dealt[one].append(np.arange(bounds[text], bounds[text + 1]))
    longest = max(shortest)[0]
    places = np.full((len(dealt), -(-longest // WINDOW) * WINDOW), -1)
    for row, (length, one) in zip(places, sorted(shortest, reverse=True)):
        row[:length] = np.concatenate(dealt[one])
    return places


class Trainer:
    """Adam steps on a copy of some weights."""

    def __init__(self, weights: dict[str, np.ndarray], starts: np.ndarray):
        self.starts, self.steps, self.seen = starts, 0, 0
        packed = np.concatenate([value.ravel() for value in weights.values()])
        # Weights, gradients, and running means of these and of their squares.
        self.packed = [packed, *(np.zeros_like(packed) for _ in range(3))]
        edges = np.cumsum([value.size for value in weights.values()])[:-1]
        self.weights, self.grads = (
            {name: part.reshape(value.shape) for (name, value), part in zip(weights.items(), np.split(whole, edges))}
            for whole in self.packed[:2])

    def learn(self, symbols: np.ndarray, inputs: np.ndarray, bounds: np.ndarray, first: int) -> None:
        """Truncated backpropagation over some texts; states are carried from window to window."""
        if len(bounds) < 2:
            return
        places, starts = _streams(bounds), np.zeros(len(symbols), bool)
        starts[bounds[:-1]] = True
        state = np.zeros((HIDDEN, len(places)), "f4")
        step = 0
        while step < places.shape[1]:
            # The fewer streams are left, the further an error is carried back.
            active = int((places[:, step] >= 0).sum())
            length = WINDOW * min(MOST_WINDOWS, max(1, len(places) // max(1, active)))
            window = np.ascontiguousarray(places[:active, step:step + length].T)
            step += length
            real = window >= 0
            fresh = starts[window] & real
            before = np.where(fresh, first, inputs[window - 1])
            state = self._window(state[:, :active], before, symbols[window], real, fresh)
            # Several small windows make one step.
            if 2 * self.seen >= len(places) * WINDOW:
                self._apply()
        if self.seen:
            self._apply()

    def _window(self, state: np.ndarray, inputs: np.ndarray, outputs: np.ndarray, real: np.ndarray,
                fresh: np.ndarray) -> np.ndarray:
        """Learn from one window of every stream, a column each; where a text is ``fresh``, its state
        starts anew."""
        weights, grads, carries = self.weights, self.grads, (~fresh).astype("f4")[:, None]
        anew, (n_steps, n_streams) = fresh.any(axis=1).tolist(), inputs.shape
        turned = lambda values: values.transpose(0, 2, 1)
        enter, carry, biases = _gate_weights(weights)
        embedded = weights["embed"][inputs]
        given = enter.T @ turned(embedded)
        given += biases[:, None]
        carried, states = np.empty_like(given), np.empty((n_steps + 1, HIDDEN, n_streams), "f4")
        states[0] = state
        gates, new = given[:, :2 * HIDDEN], given[:, 2 * HIDDEN:]
        for step in range(n_steps):
            old = states[step] * carries[step] if anew[step] else states[step]
            _step(gates[step], new[step], old, carry, carried[step], states[step + 1])
        self.seen += int(real.sum())
        _, back = _outputs(turned(states[1:])[real], outputs[real], self.starts, weights, grads)
        wrong = np.zeros(embedded.shape, "f4")
        wrong[real] = back
        wrong = np.ascontiguousarray(turned(wrong))

        # How an error of a state passes to the gates and to the state before.
        olds, keep, reset = states[:-1] * carries, gates[:, :HIDDEN], gates[:, HIDDEN:]
        to_new, slopes = (1 - keep) * (1 - new * new), np.empty((n_steps, 4, HIDDEN, n_streams), "f4")
        slopes[:, 0] = (olds - new) * keep * (1 - keep)
        slopes[:, 1] = to_new * carried[:, 2 * HIDDEN:] * reset * (1 - reset)
        slopes[:, 2] = to_new * reset
        slopes[:, 3] = keep
        whole, later = slopes.reshape(n_steps, 4 * HIDDEN, n_streams), np.zeros((HIDDEN, n_streams), "f4")
        to_old = np.hstack([weights["state"], np.eye(HIDDEN, dtype="f4")])
        for step in range(n_steps - 1, -1, -1):
            total = wrong[step]
            total += later
            slopes[step] *= total
            np.matmul(to_old, whole[step], out=later)
            if anew[step]:
                later *= carries[step]
        to_given = whole[:, :3 * HIDDEN]
        grads["state"] += (olds @ turned(to_given)).sum(axis=0)
        np.multiply(wrong, to_new, out=to_given[:, 2 * HIDDEN:])
        grads["input"] += (turned(embedded) @ turned(to_given)).sum(axis=0)
        grads["gates"] += to_given.sum(axis=(0, 2))
        places = inputs[:, :, None] * HIDDEN + np.arange(HIDDEN)
        np.add.at(grads["embed"].reshape(-1), places.ravel(), (turned(to_given) @ weights["input"].T).ravel())
        return states[-1]

    def _apply(self) -> None:
        """One step along the mean gradient of the symbols seen since the last."""
        self.steps += 1
        rate = np.float32(RATE * np.sqrt(1 - 0.99 ** self.steps) / (1 - 0.9 ** self.steps))
        for first in range(0, len(self.packed[0]), AT_ONCE):
            weights, grad, mean, square = (whole[first:first + AT_ONCE] for whole in self.packed)
            grad /= self.seen
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            weights -= rate * mean / (np.sqrt(square) + np.float32(1e-6))
            grad[:] = 0
        self.seen = 0
