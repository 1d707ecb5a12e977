import sys

from pitchledger.cli import main

sys.exit(main())
