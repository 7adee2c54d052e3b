import sys

from plumbledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
