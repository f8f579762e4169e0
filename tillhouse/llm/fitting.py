"""Shared classifier training utilities: bounded sampling and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, xxhash64

from tillhouse.llm.shuffles import broadcast_if_small
from tillhouse.llm.tasks import text_bytes

# Maximum fraction of the sample's byte budget that a single text may use.
_LARGEST_SHARE = 0.25


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[bytes], list]:
    """Sample untruncated texts and their labels, up to ``max_rows`` and ``max_bytes`` in total.

    ``labels`` has a ``label`` per ``doc_id``. Rows are sampled by a hash of their id and roughly
    balanced across labels with enough rows. Rows missing an id, label or text are excluded.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = broadcast_if_small(
        labels.groupBy("label").count(), 32 + octet_length("label")
    )
    sample_key = (xxhash64("doc_id") / 2.0**64 + 0.5) * col("count")
    candidates = (
        labels.join(label_counts, "label")
        .withColumn("turn", sample_key)
        .orderBy("turn", "label")
    )

    text_size = octet_length("text")
    running_window = Window.orderBy("turn", "label", "text").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sample = (
        docs.select("doc_id", text_bytes())
        .join(broadcast(candidates.limit(max_rows)), "doc_id")
        .filter(text_size.between(1, _LARGEST_SHARE * max_bytes))
        .distinct()
        .withColumns(
            {
                "bytes": F.sum(text_size).over(running_window),
                "rows": count("*").over(running_window),
            }
        )
        .filter((col("bytes") <= max_bytes) & (col("rows") <= max_rows))
        .toArrow()
    )
    return sample["text"].to_pylist(), sample["label"].to_pylist()


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a convex ``objective``, which returns its value and gradient, using L-BFGS."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=6)
    for _ in range(max_iter):
        step = -_newton_step(gradient, history)
        while (trial := objective(x + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        improvement = value - trial[0]
        grad_delta = trial[1] - gradient
        x, (value, gradient) = x + step, trial
        if improvement <= 1e-5 * abs(value) or step @ grad_delta <= 0:
            break
        history.append((step, grad_delta))
    return x


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
