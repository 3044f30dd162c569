"""Entry point for `python -m weekledger` and `spark-submit`."""

from weekledger.cli import main

if __name__ == "__main__":
    main()
