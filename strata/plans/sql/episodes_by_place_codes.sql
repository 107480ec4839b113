-- Episodes placed with code U1, U2 or U3.
SELECT * FROM cla_episodes WHERE PLACE IN ('U1', 'U2', 'U3')
