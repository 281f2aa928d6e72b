"""What every layer needs of the running application: its session, its files and scratch space."""
