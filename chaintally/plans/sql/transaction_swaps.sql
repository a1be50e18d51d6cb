SELECT * FROM swaps
