"""Run one corpus job from the command line: ``python -m coppice.llm JOB --data FOLDER``."""

from __future__ import annotations

from collections.abc import Sequence

from coppice import __main__ as command_line
from coppice.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    command_line.main(argv, [queries], "coppice.llm")


if __name__ == "__main__":
    main()
