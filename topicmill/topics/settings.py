"""Topic model settings."""

from dataclasses import dataclass

OPTIMIZERS = ("online", "cyclic", "em")
BASE_BATCH_FRACTION = 0.05
BATCHES_PER_CYCLE = 5


@dataclass(frozen=True)
class TopicSettings:
    """Hyperparameters for latent Dirichlet allocation.

    ``optimizer`` is ``online`` (variational Bayes on random 5% samples), ``cyclic`` (variational Bayes on each fifth
    of the corpus in turn, so that five iterations make one epoch) or ``em`` (all documents in every iteration).
    A prior of None uses the default: for EM the document prior is ``50 / n_topics + 1`` and the topic prior
    1.1; otherwise both are ``1 / n_topics``.

    The variational step size at iteration t is ``(learning_offset + t) ** -learning_decay``. The defaults
    suit corpora whose mini-batches hold many thousands of documents.
    """

    n_topics: int = 10
    iterations: int = 10
    optimizer: str = "online"
    document_prior: float | None = None
    topic_prior: float | None = None
    learning_offset: float = 1024.0
    learning_decay: float = 0.51
    seed: int = 1

    def __post_init__(self) -> None:
        if self.optimizer not in OPTIMIZERS:
            raise ValueError(
                f"the optimizer must be one of {OPTIMIZERS}, not {self.optimizer!r}"
            )
        if self.n_topics < 2 or self.iterations < 1:
            raise ValueError("a model needs at least two topics and one iteration")
        if min(self.priors) <= (1 if self.optimizer == "em" else 0):
            raise ValueError(
                "priors must be above 0, and above 1 for the optimizer 'em'"
            )

    @property
    def priors(self) -> tuple[float, float]:
        """The document prior and the topic prior, with defaults applied."""
        defaults = (
            (50 / self.n_topics + 1, 1.1)
            if self.optimizer == "em"
            else (1 / self.n_topics,) * 2
        )
        configured = (self.document_prior, self.topic_prior)
        return tuple(
            default if prior is None else prior
            for prior, default in zip(configured, defaults)
        )

    def batch_fraction(self, corpus_size: int) -> float:
        """Return the mini-batch sampling fraction: 5% of the corpus plus one document."""
        return min(1.0, BASE_BATCH_FRACTION + 1 / corpus_size)

    @property
    def n_batches(self) -> int:
        """The number of mini-batches per cycle, capped at ``iterations`` so that every document is processed."""
        return min(BATCHES_PER_CYCLE, self.iterations)

    def step_size(self, iteration: int) -> float:
        """Return the variational learning rate for the given 1-based iteration."""
        return (self.learning_offset + iteration) ** -self.learning_decay


# High learning rate and two epochs, for analyses that need distinct topics from a corpus of any size.
FAST_LEARNING = TopicSettings(optimizer="cyclic", learning_offset=1.0)
