"""``python -m tablemill``: run a job from the command line."""

from tablemill.cli import main

if __name__ == "__main__":
    main()
