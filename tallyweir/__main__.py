from tallyweir.cli import main

main()
