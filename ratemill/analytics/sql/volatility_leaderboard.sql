${most_volatile(5)}
