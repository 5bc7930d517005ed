from tallyway.cli import main

main()
