"""Warn when an iterative fit reaches its iteration limit without converging."""

from __future__ import annotations

import warnings


class ConvergenceWarning(UserWarning):
    """A model was saved although its fit had not converged."""


def warn_if_not_converged(model_name: str, num_iter: int, max_iter: int) -> None:
    if num_iter >= max_iter:
        warnings.warn(
            f"{model_name} had not settled after {max_iter} passes",
            ConvergenceWarning,
            stacklevel=3,
        )
