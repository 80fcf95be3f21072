from statline.plans.cli import main

raise SystemExit(main())
