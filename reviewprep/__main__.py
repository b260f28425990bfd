from reviewprep.plans.cli import main

main()
