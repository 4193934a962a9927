from storeledger.cli import main

main()
