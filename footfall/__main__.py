"""Entry point for `python -m footfall <job>` and the application file for `spark-submit`."""

from footfall.cli import main

if __name__ == "__main__":
    main()
