SELECT * FROM grants
