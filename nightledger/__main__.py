from nightledger.cli import main

main()
