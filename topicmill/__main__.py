"""Entry point for ``python -m topicmill`` and ``spark-submit``."""

from topicmill.cli import main

if __name__ == "__main__":
    main()
