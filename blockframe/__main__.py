import sys

from blockframe.plans.launcher import main

sys.exit(main())
