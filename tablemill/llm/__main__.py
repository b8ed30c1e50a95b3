"""Run a corpus job from the command line: ``python -m tablemill.llm --help``."""

from tablemill.cli import main
from tablemill.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
